"""Weekly active-user sketches for estimating reach over any weeks without a fact table scan."""

from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType

from reelmark.operators.merge import upsert
from reelmark.reports.audience import build_weekly_sketches
from reelmark.runtime.scratch import Scratch
from reelmark.schemas import BIGINT, DATE, columns
from reelmark.sources.lake import Lake

_SKETCH_SCHEMA = columns(week_start=DATE, row_count=BIGINT, users=BinaryType())


def upsert_sketches(lake: Lake, facts_df: DataFrame) -> DataFrame:
    """Upsert weekly sketches and return the full table. ``facts_df`` must cover complete weeks."""
    table = lake.mart("weekly_user_sketches", _SKETCH_SCHEMA)
    with Scratch(lake.spark) as scratch:
        sketches_df = scratch.stage(build_weekly_sketches(facts_df))
        return table.replace(upsert(table.read(), sketches_df, ["week_start"]))
