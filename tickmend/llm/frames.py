"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial, wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, size
from pyspark.sql.types import ArrayType

from tickmend.operators.frames import look_up
from tickmend.session import session_defaults, short_lived_stages, stage

MAX_BROADCAST_VALUES = "spark.tickmend.maxBroadcastValues"

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_STEP_CONF = {
    # Every step writes a staged table, so its shuffle files are never read again and can be cleaned up.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def use_small_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to 4 MB, unless the session already configures a limit.

    Each task holds several copies of a batch off-heap, and a batch of texts is 64 MB by default.
    """
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, "4m")


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(col(column), lit(""))


def select_doc_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text` for documents with a non-null id, replacing null text with the empty string."""
    return docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    )


@contextmanager
def scratch_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Clean up the block's temporary data on exit. Yields a function for staging results that outlive the block."""
    caller_context = copy_context()
    with session_defaults(spark, _STEP_CONF), short_lived_stages(spark):
        yield partial(caller_context.run, stage)


def staged_result(steps: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to stage its result and clean up its temporary data."""

    @wraps(steps)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        with scratch_steps(df.sparkSession) as stage_result:
            return stage_result(steps(df, *args, **kwargs))

    return wrapper


def broadcast_join_if_small(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a large `df` to a staged `lookup_df` of numbers and numeric arrays, without shuffling `df` if possible.

    The lookup table is broadcast only if a count confirms that it holds at most one million values (configurable via
    `spark.tickmend.maxBroadcastValues`). Otherwise this falls back to a shuffle join that splits skewed keys.
    """
    column_sizes = (
        size(field.name) if isinstance(field.dataType, ArrayType) else lit(1)
        for field in lookup_df.schema
    )
    n_values = lookup_df.select(F.sum(sum(column_sizes, lit(0)))).first()[0] or 0
    if n_values > int(df.sparkSession.conf.get(MAX_BROADCAST_VALUES, "1000000")):
        return look_up(df, lookup_df, join_keys, how)
    return df.join(
        broadcast(lookup_df),
        [join_keys] if isinstance(join_keys, str) else list(join_keys),
        how,
    )
