"""Train/test split by poll.

Whole polls are held out so that duplicate rows never leak across the split.
"""

from pyspark.sql import Column

HOLDOUT_INTERVAL = 5


def is_held_out(poll_seconds: Column) -> Column:
    """Return whether a poll, identified by its epoch seconds, is in the 20% holdout set."""
    return poll_seconds % HOLDOUT_INTERVAL == 0
