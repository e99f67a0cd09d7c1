"""cellarmatch: capacity-constrained allocation of requested items on Spark.

People ask for items; each item can be sold once and each person may buy a
limited number (3 by default). The package decides who buys what with Spark
DataFrame jobs, profiles the requests, explains every rejection, improves the
allocation up to the proven maximum, validates submitted solutions and keeps
results current over streams.
"""

__version__ = "0.1.0"
