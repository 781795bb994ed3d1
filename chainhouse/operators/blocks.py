"""Block queries. `numbers` is a single block number, a list or DataFrame of them, or None for all blocks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainhouse.functions.amounts import (
    WEI_TYPE,
    exact_sum,
    fee_wei,
    gas_cost,
    gwei_per_unit,
)
from chainhouse.functions.numbers import ceil_to_multiple, or_zero
from chainhouse.functions.times import DAY, HOUR, LOCAL_ZONE, local_date
from chainhouse.operators.gas import block_gas_prices
from chainhouse.operators.joins import skew_join
from chainhouse.operators.ordering import (
    calendar_window,
    running_sums,
    top_per_group,
    top_rows,
)
from chainhouse.sources.chain import Chain, Keys
from chainhouse.sources.scratch import materialize

# Minimum, default and maximum row limits for block queries by date.
MIN_DATE_ROWS = 10
DEFAULT_DATE_ROWS = 1_000
MAX_DATE_ROWS = 20_000

_DETAIL_COLUMNS = [
    "block_number",
    "timestamp",
    "gas_used",
    "base_fee_per_gas",
    "chain_id",
    "block_hash",
    "author",
]
_BLOCKS_PER_BUCKET = 1_024
_CHUNK_FANOUT = 65_536


def get_max_block_number(blocks: DataFrame) -> int | None:
    """Return the highest block number, or None if there are no blocks."""
    return blocks.agg(F.max("block_number")).first()[0]


def recent_blocks(chain: Chain, limit: int = 20) -> DataFrame:
    """Return the latest blocks, newest first. Sorts by block number because timestamps can be wrong."""
    blocks = chain.last_blocks(limit).blocks(
        "block_number", "timestamp", "block_hash", "gas_used"
    )
    return top_rows(blocks, [F.desc("block_number")], limit)


def find_block(chain: Chain, numbers: Keys = None) -> DataFrame:
    """Return the block fields shown in search results."""
    return chain.blocks("block_number", "timestamp", "block_hash", block_number=numbers)


def block_detail(chain: Chain, numbers: Keys = None) -> DataFrame:
    """Return the header fields of each block."""
    return chain.blocks(*_DETAIL_COLUMNS, block_number=numbers)


def block_transactions(
    chain: Chain, numbers: Keys = None, limit: int = 100
) -> DataFrame:
    """Return the first `limit` transactions of each block."""
    order_cols = ["transaction_index", "transaction_hash"]
    detail_cols = ["from_address", "to_address", "value_string", "gas_used", "success"]
    transactions = chain.transactions(
        "block_number", *order_cols, *detail_cols, block_number=numbers
    )
    return top_per_group(transactions, ["block_number"], order_cols, limit).drop(
        "position"
    )


def blocks_in_range(
    chain: Chain,
    start_ts: int | None,
    end_ts: int | None,
    limit: int = DEFAULT_DATE_ROWS,
) -> DataFrame:
    """Return the latest blocks in an inclusive range of epoch seconds, newest first, with their mean gas price."""
    latest_blocks = (
        block_detail(chain.during(start_ts, end_ts))
        .orderBy(F.desc("block_number"))
        .limit(limit)
    )
    return _with_avg_gas_price(chain, latest_blocks).orderBy(F.desc("block_number"))


def blocks_by_date(
    chain: Chain, requests: DataFrame, time_zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return the latest `max_rows` blocks in each request's local date range, with their mean gas price.

    `end_date` defaults to `start_date`. A request with no start date, a reversed date range or an
    out-of-bounds limit returns no rows.

    Blocks are first counted per day and block number bucket. The counts are used to prune buckets, so each request
    ranks only slightly more rows than its limit, regardless of how many blocks are in its date range.
    """
    yearly_requests = _explode_requests_by_year(requests)
    day_bounds = F.min(F.unix_date("start_date")), F.max(F.unix_date("end_date"))
    first_day, last_day = yearly_requests.agg(*map(or_zero, day_bounds)).first()
    # Pad the range by a day on each side, which covers any UTC offset.
    blocks = block_detail(
        chain.during((first_day - 1) * DAY, (last_day + 2) * DAY)
    ).withColumns(
        {
            "day": local_date(F.col("timestamp"), time_zone),
            "stretch": F.floor(F.col("block_number") / _BLOCKS_PER_BUCKET),
        }
    )
    bucket_counts = (
        blocks.groupBy("day", "stretch").count().withColumn("year", F.year("day"))
    )
    candidate_buckets = bucket_counts.join(yearly_requests, "year").where(
        F.col("day").between(F.col("start_date"), F.col("end_date"))
    )

    request_window = Window.partitionBy("request_id")
    higher_buckets_window = request_window.orderBy(F.desc("stretch")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    required_buckets = (
        candidate_buckets.withColumn(
            "higher_blocks", or_zero(F.sum("count").over(higher_buckets_window))
        )
        .where(F.col("higher_blocks") < F.col("max_rows"))
        .select("request_id", "max_rows", "day", "stretch")
    )
    latest_blocks = (
        blocks.join(required_buckets, ["day", "stretch"])
        .withColumn(
            "position",
            F.row_number().over(request_window.orderBy(F.desc("block_number"))),
        )
        .where(F.col("position") <= F.col("max_rows"))
    )
    return _with_avg_gas_price(
        chain, latest_blocks.select("request_id", *_DETAIL_COLUMNS)
    )


def block_fee_split(chain: Chain) -> DataFrame:
    """Split each block's fees into the burned base fee and the tips paid to its author."""
    blocks = chain.blocks("block_number", "author", "base_fee_per_gas")
    paying_tx = (
        chain.with_strays()
        .transactions("block_number", "gas_price", "gas_used")
        .dropna()
    )
    burn_price = F.least("gas_price", or_zero("base_fee_per_gas"))
    fee_totals = (
        skew_join(paying_tx, blocks.drop("author"), "block_number")
        .groupBy("block_number")
        .agg(
            F.count("*").alias("paying_tx"),
            exact_sum(fee_wei()).alias("fees_wei"),
            exact_sum(gas_cost(burn_price)).alias("burned_wei"),
            F.sum(F.col("gas_used").cast(WEI_TYPE)).alias("gas"),
        )
    )

    def zero_if_no_paying_tx(amount: Column) -> Column:
        return F.when(F.col("paying_tx").isNull(), 0).otherwise(amount)

    return blocks.join(fee_totals, "block_number", "left").select(
        "block_number",
        "author",
        or_zero("paying_tx").alias("paying_tx"),
        zero_if_no_paying_tx(F.col("fees_wei")).alias("fees_wei"),
        zero_if_no_paying_tx(F.col("burned_wei")).alias("burned_wei"),
        zero_if_no_paying_tx(F.try_subtract("fees_wei", "burned_wei")).alias(
            "tips_wei"
        ),
        gwei_per_unit(F.col("fees_wei"), F.col("gas")).alias("weighted_gas_price_gwei"),
    )


def block_author_shares(chain: Chain) -> DataFrame:
    """Rank authors by share of blocks, with their most frequent `extra_data` and longest run of consecutive blocks."""
    blocks = chain.blocks("block_number", "author", "extra_data").dropna(
        subset="author"
    )
    numbered = running_sums(blocks, ["author"], ["block_number"], {"nth": F.lit(1)})
    # Gaps and islands: the block number minus the per-author row number is constant within a streak.
    streaks = numbered.groupBy(
        "author", (F.col("block_number") - F.col("nth")).alias("streak")
    ).count()
    authors = streaks.groupBy("author").agg(
        F.sum("count").alias("block_count"), F.max("count").alias("longest_streak")
    )
    tag_counts = (
        blocks.dropna(subset="extra_data").groupBy("author", "extra_data").count()
    )
    top_tags = top_per_group(
        tag_counts, ["author"], [F.desc("count"), "extra_data"], 1
    ).select("author", "extra_data")

    block_count = F.col("block_count")
    ranked = running_sums(
        authors.join(top_tags, "author", "left"),
        [],
        [block_count.desc(), "author"],
        {"position": F.lit(1), "blocks_so_far": block_count},
        {"all_blocks": block_count},
    )
    return ranked.select(
        "author",
        "position",
        "block_count",
        (block_count / F.col("all_blocks")).alias("share"),
        (F.col("blocks_so_far") / F.col("all_blocks")).alias("cumulative_share"),
        F.col("extra_data").alias("usual_extra_data"),
        "longest_streak",
    )


def hourly_block_index(chain: Chain) -> DataFrame:
    """Return the chain head as of each hour boundary, forward-filling hours without blocks."""
    blocks = chain.blocks("block_number", "timestamp", "base_fee_per_gas").dropna(
        subset="timestamp"
    )
    hourly_stats = blocks.groupBy(
        ceil_to_multiple(F.col("timestamp"), HOUR).alias("hour")
    ).agg(
        F.max(F.struct(*blocks.columns)).alias("highest"), F.count("*").alias("blocks")
    )
    hour = F.col("hour")
    hour_window = calendar_window("hour")
    intervals = hourly_stats.withColumns(
        {
            "head": F.max("highest").over(hour_window),
            "until": F.coalesce(F.lead(hour).over(hour_window) - HOUR, hour),
        }
    )
    return _explode_hours(intervals.withColumn("hour_ts", hour)).select(
        "hour_ts",
        F.col("head.block_number").alias("head_block"),
        F.col("head.timestamp").alias("head_timestamp"),
        "head.base_fee_per_gas",
        F.when(F.col("hour_ts") == hour, F.col("blocks"))
        .otherwise(0)
        .alias("new_blocks"),
    )


def _explode_hours(intervals: DataFrame) -> DataFrame:
    """Explode each interval into one row per hour from `hour_ts` to `until`, inclusive.

    A corrupt timestamp can create a gap of billions of hours. Intervals are split into progressively smaller chunks
    and repartitioned after each split, which bounds array sizes and keeps a single task from handling the whole gap.
    """
    num_partitions = int(
        intervals.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    for step in (_CHUNK_FANOUT**2 * HOUR, _CHUNK_FANOUT * HOUR):
        chunk_starts = intervals.withColumn(
            "hour_ts", F.explode(F.sequence("hour_ts", "until", F.lit(step)))
        )
        chunks = chunk_starts.withColumn(
            "until", F.least("until", F.try_add("hour_ts", F.lit(step - HOUR)))
        )
        intervals = chunks.repartition(num_partitions, "hour_ts")
    return intervals.withColumn(
        "hour_ts", F.explode(F.sequence("hour_ts", "until", F.lit(HOUR)))
    )


def _explode_requests_by_year(requests: DataFrame) -> DataFrame:
    """Apply defaults, drop invalid requests and emit one row per year covered, with `year` as the join key."""
    with_defaults = requests.select(
        "request_id",
        "start_date",
        F.coalesce("end_date", "start_date").alias("end_date"),
        F.coalesce("max_rows", F.lit(DEFAULT_DATE_ROWS)).alias("max_rows"),
    )
    is_valid = (F.col("start_date") <= F.col("end_date")) & F.col("max_rows").between(
        MIN_DATE_ROWS, MAX_DATE_ROWS
    )
    return with_defaults.where(is_valid).withColumn(
        "year", F.explode(F.sequence(F.year("start_date"), F.year("end_date")))
    )


def _with_avg_gas_price(chain: Chain, blocks: DataFrame) -> DataFrame:
    """Add `avg_gas_price_gwei`, aggregating only the transactions of these blocks."""
    selected_blocks = materialize(blocks)
    prices = block_gas_prices(chain, selected_blocks)
    return selected_blocks.join(prices, "block_number", "left").select(
        *selected_blocks.columns, "avg_gas_price_gwei"
    )
