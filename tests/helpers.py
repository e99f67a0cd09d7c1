"""Small builders for hand-made inputs."""

from __future__ import annotations


def requests_df(spark, spec: str):
    """``"A:x B:x"`` -> requests with seq 1, 2, ... in the given order."""
    rows = [(i + 1,) + tuple(tok.split(":", 1)) for i, tok in enumerate(spec.split())]
    return spark.createDataFrame(rows, "seq long, person string, item string")


def pairs_of(df) -> list[str]:
    return sorted(f"{r.person}:{r.item}" for r in df.select("person", "item").collect())
