"""Synthetic transactions.

A batch starts as *slots*: narrow placeholder rows with an account, a sequence number ``n`` and a
``position`` in the batch. Only accounts are shuffled to generate them; the remaining columns are
derived just before the write.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    date_add,
    explode,
    least,
    lit,
    lpad,
    make_dt_interval,
    sequence,
    when,
)

from cardfolio.functions.hashing import stable_random_int, stable_uuid, text_hash
from cardfolio.functions.labels import ZIP_REGIONS
from cardfolio.functions.series import round_robin, amount_every_nth_row
from cardfolio.model import APPROVED, CHARGEBACK, DECLINED, DUPLICATE, TRANSACTIONS
from cardfolio.operators.joins import anti_join, expand_rows
from cardfolio.operators.ranking import assign_ids, with_global_index
from cardfolio.plans.accounts.profiles import account_profiles
from cardfolio.plans.generation.catalogs import (
    MERCHANT_CODES,
    DEFAULT_GENERATION_CONFIG,
    GenerationConfig,
)
from cardfolio.plans.portfolio import Portfolio
from cardfolio.session import get_shuffle_partitions
from cardfolio.sources.scratch import materialize
from cardfolio.sources.tables import Source
from cardfolio.sources.warehouse import Warehouse

_ACCOUNT_COLUMNS = ("account_id", "account_number", "product_code")

# Number and length of the consecutive date blocks that business dates fall in.
_BLOCKS = 14
_BLOCK_DAYS = 30

# Start offset and length, in days, of the two activity bursts in each block.
_BURST_STARTS = (0, 15)
_BURST_DAYS = (14, 15)

# (N, status): every Nth transaction gets the status. The first match applies; the default is approved.
_STATUS_PERIODS = ((50, DUPLICATE), (20, CHARGEBACK), (5, DECLINED))

_MINUTES_PER_YEAR = 525_600

# Maximum number of slots exploded from one row, to preserve parallelism when there are few accounts.
_CYCLES_PER_ROW = 256

_MIN_SLOTS_PER_TASK = 10_000


def get_accounts_with_customer(portfolio: Portfolio) -> DataFrame:
    """Return the accounts that have a matching customer; only these receive transactions."""
    return materialize(
        account_profiles(portfolio.accounts, portfolio.customers).select(
            *_ACCOUNT_COLUMNS
        )
    )


def generate_slots_per_account(
    accounts: DataFrame, recipe: GenerationConfig = DEFAULT_GENERATION_CONFIG
) -> DataFrame:
    """Generate slots for each account with an account number, whose hash sets the slot count and date block."""
    accounts_with_number = accounts.filter(col("account_number").isNotNull())
    hashed_accounts = accounts_with_number.withColumn(
        "block_hash", text_hash(col("account_number"), recipe.seed)
    )
    slot_count = recipe.fewest + col("block_hash") % (recipe.most - recipe.fewest + 1)
    return expand_rows(
        with_global_index(hashed_accounts, "account_id", "first", weight=slot_count),
        slot_count,
        "n",
    ).select(
        *_ACCOUNT_COLUMNS,
        "block_hash",
        "n",
        (col("first") + col("n") - 1).alias("position"),
        stable_uuid(
            "per_account", concat_ws("|", "account_id", "n"), recipe.seed
        ).alias("trnx_id"),
    )


def generate_slots_by_stride(
    accounts: DataFrame,
    num_slots: int,
    recipe: GenerationConfig = DEFAULT_GENERATION_CONFIG,
) -> DataFrame:
    """Generate exactly ``num_slots`` slots, stepping through the accounts in id order by ``recipe.stride``.

    A full cycle covers every account if the stride and the account count are coprime. The date
    block is chosen per slot.

    The assignment repeats with a period equal to the account count, so only the first cycle is
    joined to the accounts. Later cycles are exploded from it without a join.
    """
    spark = accounts.sparkSession
    cycle_length = max(accounts.count(), 1)
    first_cycle = spark.range(1, min(cycle_length, num_slots) + 1).selectExpr(
        "id AS n", f"id * {recipe.stride} % {cycle_length} AS seat"
    )
    segment_length = cycle_length * _CYCLES_PER_ROW
    return (
        first_cycle.join(
            with_global_index(accounts, "account_id", "seat", start=0), "seat"
        )
        .withColumn("n", explode(sequence("n", lit(num_slots), lit(segment_length))))
        .repartition(
            min(get_shuffle_partitions(spark), num_slots // _MIN_SLOTS_PER_TASK + 1),
            "n",
        )
        .withColumn(
            "n",
            explode(
                sequence(
                    "n",
                    least(col("n") + segment_length - 1, lit(num_slots)),
                    lit(cycle_length),
                )
            ),
        )
        .select(
            *_ACCOUNT_COLUMNS,
            lit(None).cast("bigint").alias("block_hash"),
            "n",
            col("n").alias("position"),
            stable_uuid("fixed_volume", col("n"), recipe.seed).alias("trnx_id"),
        )
    )


def populate_transaction_columns(
    slots: DataFrame,
    merchants: DataFrame,
    recipe: GenerationConfig = DEFAULT_GENERATION_CONFIG,
) -> DataFrame:
    """Derive the remaining transaction columns from each slot's account number, ``n`` and ``trnx_id``."""

    def uniform_amount(column_name: str, min_amount: int, max_amount: int) -> Column:
        cents = 100 * min_amount + stable_random_int(
            column_name,
            col("trnx_id"),
            100 * (max_amount - min_amount) + 1,
            recipe.seed,
        )
        return cents.cast("int") * lit(Decimal("0.01"))

    n, slot_hash = col("n"), col("slot_hash")
    block_index = coalesce("block_hash", slot_hash) % _BLOCKS
    day_offset = round_robin(slot_hash, _BURST_STARTS) + text_hash(
        n, recipe.seed
    ) % round_robin(slot_hash, _BURST_DAYS)
    midnight = lit(recipe.today).cast("timestamp_ntz")
    zip_start = round_robin(n, [int(first) for _, first, _ in ZIP_REGIONS])
    zip_count = round_robin(
        n, [int(last) - int(first) + 1 for _, first, last in ZIP_REGIONS]
    )
    zipcode = zip_start + stable_random_int(
        "location_zipcode", col("trnx_id"), zip_count, recipe.seed
    )
    status_exprs = [when(n % period == 0, status) for period, status in _STATUS_PERIODS]

    derived_columns = {
        "credit_card_number": concat(
            lit("37"), lpad(slot_hash.cast("string"), 13, "0")
        ),
        "trnx_amt": uniform_amount("trnx_amt", 10, 1500),
        "trnx_date": date_add(
            lit(recipe.first_day), (block_index * _BLOCK_DAYS + day_offset).cast("int")
        ),
        "trx_timestamp": midnight
        - make_dt_interval(mins=(n % _MINUTES_PER_YEAR).cast("int")),
        "location_zipcode": lpad(zipcode.cast("string"), 5, "0"),
        "ip_address": concat_ws(".", lit("192.168"), n % 255, 7 * n % 255),
        "credit_line": lit("Credit_card"),
        "fees": amount_every_nth_row(n, 10, lit(39)),
        "interest": amount_every_nth_row(n, 8, uniform_amount("interest", 0, 50)),
        "credits": amount_every_nth_row(n, 4, uniform_amount("credits", 0, 200)),
        "previous_balance": uniform_amount("previous_balance", 0, 3000),
        "status": coalesce(*status_exprs, lit(APPROVED)),
    }
    enriched_slots = slots.withColumns(
        {
            "merchant_code": round_robin(n, MERCHANT_CODES),
            "slot_hash": text_hash(
                concat("account_number", n.cast("string")), recipe.seed
            ),
        }
    )
    # The filter limits the broadcast to one row per code in MERCHANT_CODES.
    merchant_lookup = merchants.filter(col("merchant_code").isin(*MERCHANT_CODES)).drop(
        "category"
    )
    return enriched_slots.join(
        broadcast(merchant_lookup), "merchant_code", "left"
    ).withColumns(
        {
            field.name: derived_columns[field.name].cast(field.type)
            for field in TRANSACTIONS.fields
            if field.name in derived_columns
        }
    )


def _append_batch(
    portfolio: Portfolio, output: str | None, slots: DataFrame, recipe: GenerationConfig
) -> DataFrame:
    """Append transactions for slots not yet in the table, and return the stored transactions for all slots."""
    warehouse = Warehouse(portfolio.spark, output)
    existing_df = warehouse.read(TRANSACTIONS)
    if existing_df.isEmpty():
        new_slots = slots.withColumnRenamed("position", "id")
    else:
        new_slots = assign_ids(
            materialize(anti_join(slots, existing_df, "trnx_id")),
            "position",
            existing_df,
        )
    warehouse.append_rows(
        TRANSACTIONS,
        populate_transaction_columns(new_slots, portfolio.merchants, recipe),
    )
    batch_df = warehouse.read(TRANSACTIONS).join(
        slots.select("trnx_id", "n"), "trnx_id"
    )
    return batch_df.select("n", *TRANSACTIONS.columns[1:])


def populate_transactions_per_account(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    recipe: GenerationConfig = DEFAULT_GENERATION_CONFIG,
) -> DataFrame:
    """Append 5 to 15 transactions per account, clustered in one 30-day block, and return them.

    ``n`` is a transaction's sequence number within its account. Reruns are idempotent.
    """
    portfolio = Portfolio(spark, source)
    return _append_batch(
        portfolio,
        output,
        generate_slots_per_account(get_accounts_with_customer(portfolio), recipe),
        recipe,
    )


def populate_transactions_fixed_volume(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    transactions: int | None = None,
    recipe: GenerationConfig = DEFAULT_GENERATION_CONFIG,
) -> DataFrame:
    """Append an exact number of transactions, distributed evenly across the accounts, and return them.

    ``n`` is a transaction's sequence number within the batch. ``transactions`` defaults to the
    number of transactions in the source. Reruns are idempotent.
    """
    portfolio = Portfolio(spark, source)
    num_slots = portfolio.transactions.count() if transactions is None else transactions
    return _append_batch(
        portfolio,
        output,
        generate_slots_by_stride(
            get_accounts_with_customer(portfolio), num_slots, recipe
        ),
        recipe,
    )
