"""Generic DataFrame -> DataFrame operators, parameterised by key, version
and metric columns."""

from folio.operators.latest import latest_per_key
from folio.operators.upsert import upsert, upsert_newer_only
from folio.operators.topk import top_k, leaderboard, overlap, top_k_per_group

__all__ = [
    "latest_per_key",
    "upsert",
    "upsert_newer_only",
    "top_k",
    "leaderboard",
    "overlap",
    "top_k_per_group",
]
