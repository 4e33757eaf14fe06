"""Incremental refresh of the fact from one day's extracts.

Given the raw tables the previous fact was built from (``base``), the rows that
arrived since (``delta``, same eight tables) and the previous fact, return the
fact of ``base + delta`` without rebuilding it all:

1. Changed purchases: those with new sale, basket or receipt promo rows, and those
   that spent a code of a cart with new redemption or code rows. The total of such a
   purchase may change, and with it the share of every voucher spent on it.
2. The carts of all these vouchers are rebuilt, with those that changed themselves.
   Other purchases on which their codes were spent keep their totals, so they are
   only read to find these. Nothing further can change: the work is a fixed number
   of joins with small sets of keys, however long a chain of shared codes is.
3. The previous rows of all other carts are kept. Redemptions without a cart have
   no key; those of a month with new ones are rebuilt together.
4. Rows without a sale id share one group across all carts; its new total is
   the weight of the kept such rows plus that of the rebuilt ones, and the kept
   rows' allocations are recomputed from their own columns.
5. Kept rows of members with a new profile version take the new consent date.

``refresh_stored_fact`` keeps the fact in one part for each month of redemption and
writes only the months in which a row changes. A day's delta can be applied again, after
a stop for instance, with the same result. A change to the store list or the catalogue
can affect every row, so it rebuilds the whole fact.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherlens.functions.columns import (UNUSED, format_date, round_money, safe_date, safe_divide,
                                           trim_key)
from voucherlens.operators.latest import latest_record
from voucherlens.plans.mart import build_fact, fact_rows, project_fact
from voucherlens.plans.staging import stage
from voucherlens.session import stored
from voucherlens.sources.parts import Parts, current_parts, replace_parts, write_parts
from voucherlens.sources.tables import RawTables

#: The part of used vouchers whose sale has no id: they share one total, which changes often.
SHARED_PART = "shared-total"
NO_MONTH = "no-month"


class Update(NamedTuple):
    """What a delta changes."""

    units: DataFrame     # units (see _unit) whose previous rows are replaced
    rows: DataFrame      # the joined rows that replace them
    consents: DataFrame  # current consent date of each member with a new profile version


def union_tables(base: RawTables, delta: RawTables) -> RawTables:
    return RawTables(**{name: df.unionByName(getattr(delta, name)) for name, df in base.items()})


def _unit(cart: str, month: Column) -> Column:
    """What is rebuilt together: a cart, or a month's redemptions without a cart."""
    return F.coalesce(F.col(cart).cast("string"),
                      F.concat(F.lit("month "), F.coalesce(month, F.lit(""))))


def _keys(*sources: DataFrame) -> DataFrame:
    """The distinct keys of all sources, without NULLs."""
    return reduce(DataFrame.union, sources).dropna().distinct()


def _found(*sources: DataFrame) -> DataFrame:
    """Keys found in whole tables. Stored, so that Spark knows how few they are and
    broadcasts them instead of shuffling the next table."""
    return stored(_keys(*sources), "changed-keys")


def _matching(df: DataFrame, *lookups: tuple[list[Column], DataFrame]) -> DataFrame:
    """The rows of ``df`` whose columns are among the distinct keys of any lookup, found
    in one pass."""
    joined, found = df, []
    for i, (columns, keys) in enumerate(lookups):
        names = [f"_key_{i}_{j}" for j in range(len(columns))]
        equal = reduce(and_, (c == F.col(n) for c, n in zip(columns, names)))
        if len(lookups) == 1:
            return df.join(keys.toDF(*names), equal, "left_semi")
        joined = joined.join(keys.toDF(*names), equal, "left")
        found.append(F.col(names[0]).isNotNull())
    return joined.where(reduce(or_, found)).select(*df.columns)


def find_update(full: RawTables, delta: RawTables) -> Update:
    """The rows to replace in the fact once ``delta`` is part of ``full``."""
    codes = full.voucher_code.select("cart_id", "voucher_code", "voucher_use_date")
    sales = full.voucher_sales
    cart, code, purchase = [F.col("cart_id")], [F.col("voucher_code")], [F.col("transaction_id")]
    basket, receipt = [trim_key("transaction_id")], [F.col("store_code"), F.col("ref_no")]

    own_carts = _keys(delta.voucher_redemption.select(*cart), delta.voucher_code.select(*cart))
    own_codes = _found(_matching(codes, (cart, own_carts)).select(*code), delta.voucher_sales.select(*code))
    changed_sales = stored(_matching(
        sales, (code, own_codes), (basket, _keys(delta.bucket_sales.select(*basket))),
        (receipt, _keys(delta.promocode_discount.select(*receipt)))).select(*purchase, *code), "changed-sales")
    changed_codes = _found(_matching(sales, (purchase, _keys(changed_sales.select(*purchase)))).select(*code),
                           changed_sales.select(*code))
    carts = _found(_matching(codes, (code, changed_codes)).select(*cart), own_carts)

    # To rebuild these carts: all their codes, the purchases made with them, and whatever
    # else counts towards the totals of those purchases.
    their_codes = _found(_matching(codes, (cart, carts)).select(*code))
    purchases = _found(_matching(sales, (code, their_codes)).select(*purchase))
    sales_part = stored(_matching(sales, (code, their_codes), (purchase, purchases)), "sales-part")
    codes_part = stored(_matching(codes, (cart, carts), (code, _keys(sales_part.select(*code)))), "codes-part")

    def redemption_unit() -> Column:
        return _unit("cart_id", format_date(safe_date("payment_date"), "yyyy-MM"))

    units = _keys(carts.select(F.col("cart_id").cast("string").alias("unit")),
                  delta.voucher_redemption.where("cart_id IS NULL").select(redemption_unit()))
    read_units = _keys(units, codes_part.select(F.col("cart_id").cast("string")))
    redemptions = stored(_matching(full.voucher_redemption, ([redemption_unit()], read_units)), "redemptions-part")
    new_versions = _keys(delta.customer_history.select("customer_id"))
    members = _keys(redemptions.select("customer_id"), new_versions)
    part = stage(RawTables(
        branch=full.branch, voucher_history=full.voucher_history,
        customer_history=stored(_matching(full.customer_history, ([F.col("customer_id")], members)), "profiles-part"),
        voucher_redemption=redemptions, voucher_code=codes_part, voucher_sales=sales_part,
        bucket_sales=_matching(full.bucket_sales, (basket, _keys(sales_part.select(*basket)))),
        promocode_discount=_matching(full.promocode_discount, (receipt, _keys(sales_part.select(*receipt))))))
    # The total of rows without a sale id also counts kept rows; _with_total sets it.
    rows = _matching(fact_rows(part, null_group_total=F.lit(None).cast("decimal(38,4)")),
                     ([_unit("r_cart_id", format_date("r_payment_date", "yyyy-MM"))], units))
    consents = latest_record(
        _matching(part.stg_customer.select("customer_id", "customer_history_id", "consent_date"),
                  ([F.col("customer_id")], new_versions)), ["customer_id"], "customer_history_id")
    return Update(units, stored(rows, "rebuilt-rows"), consents.select(
        F.col("customer_id").alias("_member"), format_date("consent_date", "yyyy-MM-dd").alias("_consent")))


def _without(fact: DataFrame, units: DataFrame) -> DataFrame:
    return fact.join(units.toDF("_unit"), _unit("redeem_order_id", F.col("redeem_month")) == F.col("_unit"),
                     "left_anti")


def _shares_total() -> Column:
    return (F.col("voucher_status") == F.lit(UNUSED)) & (F.col("total_discount") != 0)


def _shared_total(fact: DataFrame) -> Decimal:
    """The weight of all rows of ``fact`` without a sale id."""
    return fact.where(_shares_total()).agg(
        F.sum(F.col("total_discount").cast("decimal(38,4)"))).first()[0] or Decimal(0)


def _new_total(kept: DataFrame, rows: DataFrame) -> Decimal:
    rebuilt = rows.where("s_transaction_id IS NULL").agg(F.sum(F.col("weight").cast("decimal(38,4)"))).first()[0]
    return _shared_total(kept) + (rebuilt or Decimal(0))


def _with_total(rows: DataFrame, total: Decimal) -> DataFrame:
    return project_fact(rows.withColumn(
        "transaction_total", F.when(F.col("s_transaction_id").isNull(), F.lit(total).cast("decimal(38,4)"))
        .otherwise(F.col("transaction_total"))))


def _brought_up_to_date(kept: DataFrame, total: Decimal, consents: DataFrame) -> DataFrame:
    """Kept rows with the new shared total and their members' new consent dates."""
    amounts = {"allocated_sales_before_discount": "sales_before_discount",
               "allocated_sales_after_discount": "sales_after_discount",
               "allocated_product_cogs": "bucket_product_cogs"}
    share = safe_divide("total_discount", "_shared_total")
    return (kept.withColumn("_shared_total", F.lit(total).cast("decimal(38,4)"))
            .join(consents, F.col("redeem_accountid") == F.col("_member"), "left")
            .withColumns({name: F.when(F.col("voucher_status") == F.lit(UNUSED), round_money(share * F.col(amount)))
                          .otherwise(F.col(name)) for name, amount in amounts.items()})
            .withColumn("consent_date", F.when(F.col("_member").isNotNull(), F.col("_consent"))
                        .otherwise(F.col("consent_date")))
            .select(*kept.columns))


def _changes_every_row(delta: RawTables) -> bool:
    return not (delta.branch.isEmpty() and delta.voucher_history.isEmpty())


def incremental_refresh(spark: SparkSession, base: RawTables, delta: RawTables,
                        previous_fact: DataFrame) -> DataFrame:
    """The fact of ``base + delta``, rebuilding only the rows the delta can change.

    ``previous_fact`` is read twice, so it should be a stored table."""
    full = union_tables(base, delta)
    if _changes_every_row(delta):
        return build_fact(stage(full))
    update = find_update(full, delta)
    kept = _without(previous_fact, update.units)
    total = _new_total(kept, update.rows)
    rebuilt = _with_total(update.rows, total)
    return _brought_up_to_date(kept, total, update.consents).select(*rebuilt.columns).unionByName(rebuilt)


def _part() -> Column:
    return F.when(_shares_total(), F.lit(SHARED_PART)).otherwise(F.coalesce("redeem_month", F.lit(NO_MONTH)))


def store_fact(spark: SparkSession, fact: DataFrame, root: str) -> Parts:
    """Store a whole fact under ``root``, in a part for each month of redemption."""
    return write_parts(spark, fact, _part(), root)


def refresh_stored_fact(spark: SparkSession, base: RawTables, delta: RawTables, root: str) -> Parts:
    """Bring the fact stored under ``root`` from ``base`` to ``base + delta``, writing only
    the months in which a row changes. Without a stored fact, the whole fact is built."""
    full = union_tables(base, delta)
    before = current_parts(spark, root)
    if before is None or _changes_every_row(delta):
        return store_fact(spark, build_fact(stage(full)), root)
    update = find_update(full, delta)
    fact = before.read(spark)
    old_total, total = _shared_total(fact), _new_total(_without(fact, update.units), update.rows)
    rebuilt = _with_total(update.rows, total)
    if (old_total == 0) != (total == 0):
        changed = set(before.folders)  # shares turn from NULL to 0, or back
        touched = [rebuilt]
    else:
        new_consent = fact.join(update.consents, (F.col("redeem_accountid") == F.col("_member"))
                                & ~F.col("consent_date").eqNullSafe(F.col("_consent")), "left_semi")
        replaced = _matching(fact, ([_unit("redeem_order_id", F.col("redeem_month"))], update.units))
        changed = {SHARED_PART} & before.folders.keys() if old_total != total else set()
        touched = [new_consent, replaced, rebuilt]
    changed |= {r[0] for r in reduce(DataFrame.union, (df.select(_part()) for df in touched)).distinct().collect()}
    if not changed:
        return before

    def part(name: str) -> DataFrame:
        # No update moves a kept row to another part.
        kept = _brought_up_to_date(_without(before.read(spark, [name]), update.units), total, update.consents)
        return kept.unionByName(rebuilt.where(_part() == name))

    return replace_parts(spark, {name: part(name) for name in sorted(changed)}, root,
                         {name: path for name, path in before.folders.items() if name not in changed})
