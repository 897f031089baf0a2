"""Deduplication of the update feed: re-exported full campaign rows that may be late or repeated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcast.operators.relational import get_last_per_key


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per campaign by ``exported_at``, breaking ties by ``update_id``.

    Updates with a null ``project_id`` are dropped. Applying this to batches of a feed and then to
    their union gives the same result as applying it once to the whole feed.
    """
    keyed_updates = updates.filter(F.isnotnull("project_id"))
    return get_last_per_key(keyed_updates, ["project_id"], ["exported_at", "update_id"])
