"""Reports for finance, risk and operations.

Child tables are pre-aggregated to one row per payment to avoid join skew: a payment with a third
of all API calls contributes a single row to the join.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    max_by,
    nullif,
    regexp_extract,
    split,
    struct,
    to_date,
    trim,
    trunc,
    unix_date,
    when,
)
from pyspark.sql.group import GroupedData

from rowtide.functions.clock import epoch_micros
from rowtide.functions.json import parse_object
from rowtide.functions.payments import (
    FAILED,
    PAID,
    SUCCESS_CODE,
    cast_to_total_type,
    has_payer,
    is_paid,
    money_sum,
    normalise_code,
)
from rowtide.functions.sql import string_literal
from rowtide.operators.graph import connected_components
from rowtide.operators.skew import lookup_join
from rowtide.operators.timeline import (
    SkewAwareWindow,
    last_before,
    previous_row,
    running_sum,
)
from rowtide.plans.dataset import Dataset
from rowtide.tables import (
    API_LOGS,
    CHARGEBACK,
    DB_ID,
    REFUND_REQUESTS,
    TRANSACTION,
    TableSpec,
)
from rowtide.workspace import materialize

PAYMENT_KEYS = TRANSACTION.row_id

PAYER_SKETCH_BITS = 13
"""2^13 HyperLogLog registers give a standard error of 1.2%."""


def payment_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the four tables into one row per payment, with its API calls, refunds and chargebacks.

    ``refunded_amount`` includes only paid refunds, while ``disputed_amount`` includes all
    chargebacks.
    """
    data = Dataset(spark, data_dir)
    calls = _group_by_payment(
        data.warehouse(API_LOGS), "transaction_transactionID"
    ).agg(
        count("*").alias("call_count"),
        max_by("ResponseCode", "logId").alias("last_response_code"),
    )
    refunds = _group_by_payment(data.warehouse(REFUND_REQUESTS), "transactionId").agg(
        count("*").alias("refund_count"),
        F.sum(when(is_paid(), col("amount"))).alias("refunded_amount"),
    )
    chargebacks = _group_by_payment(data.warehouse(CHARGEBACK), "transactionId").agg(
        count("*").alias("chargeback_count"), F.sum("amount").alias("disputed_amount")
    )
    return (
        data.warehouse(TRANSACTION)
        .select(
            *PAYMENT_KEYS, "merchantID", "createdDate", "status", "amount", "currency"
        )
        .join(calls, PAYMENT_KEYS, "left")
        .join(refunds, PAYMENT_KEYS, "left")
        .join(chargebacks, PAYMENT_KEYS, "left")
        .fillna(0, ["call_count", "refund_count", "chargeback_count"])
        .withColumns(
            {
                name: cast_to_total_type(name)
                for name in ("refunded_amount", "disputed_amount")
            }
        )
    )


def merchant_daily_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each merchant is owed per currency and day, with a running balance.

    ``net`` is the day's paid payments minus their fees and paid refunds. Currency codes are
    normalised, and missing codes become UNKNOWN.
    """
    data = Dataset(spark, data_dir)

    def read_paid_rows(spec: TableSpec, *exprs: str) -> DataFrame:
        return (
            data.warehouse(spec)
            .where(is_paid())
            .selectExpr("currency", "createdDate", *exprs)
        )

    payments = read_paid_rows(
        TRANSACTION, "merchantID", "1 AS payment", "amount AS gross", "feeAmount"
    )
    refunds = read_paid_rows(
        REFUND_REQUESTS, "merchantId AS merchantID", "amount AS refund"
    )
    currency = coalesce(nullif(normalise_code("currency"), lit("")), lit("UNKNOWN"))
    balance_window = Window.partitionBy("merchantID", "currency").orderBy("day")
    return (
        payments.unionByName(refunds, allowMissingColumns=True)
        .dropna(subset=["merchantID", "createdDate"])
        .groupBy(
            "merchantID",
            currency.alias("currency"),
            to_date("createdDate").alias("day"),
        )
        .agg(
            count("payment").alias("payment_count"),
            money_sum("gross").alias("gross"),
            money_sum("feeAmount").alias("fees"),
            money_sum("refund").alias("refunds"),
        )
        .withColumn("net", cast_to_total_type(expr("gross - fees - refunds")))
        .withColumn("balance", cast_to_total_type(F.sum("net").over(balance_window)))
    )


def over_refunded_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments whose refunds exceed the amount collected, and the first refund in excess.

    Only paid refunds count, accumulated in id order. The collected amount of an unpaid payment is
    zero.
    """
    data = Dataset(spark, data_dir)
    refunds = (
        data.warehouse(REFUND_REQUESTS)
        .where(is_paid())
        .selectExpr("transactionId AS transactionID", DB_ID, "id", "amount")
        .dropna()
    )
    payment_struct = expr(
        f"struct(merchantID, if(status = {PAID}, amount, 0.00) AS collected)"
    )
    payments = (
        data.warehouse(TRANSACTION)
        .join(refunds.select(*PAYMENT_KEYS).distinct(), PAYMENT_KEYS, "semi")
        .select(*PAYMENT_KEYS, payment_struct.alias("opening"))
    )
    # A payment has a null refund id, so it sorts first and is forward-filled onto its refunds.
    entries = payments.unionByName(refunds, allowMissingColumns=True)
    ledger = SkewAwareWindow(refunds, PAYMENT_KEYS, ["id"]).annotate(
        entries, payment=last_before(col("opening")), so_far=running_sum(col("amount"))
    )
    return (
        ledger.where("payment.collected IS NOT NULL")
        .groupBy(*PAYMENT_KEYS, "payment.merchantID", "payment.collected")
        .agg(
            count("*").alias("refund_count"),
            money_sum("amount").alias("refunded"),
            cast_to_total_type(expr("sum(amount) - payment.collected")).alias("excess"),
            expr("min(if(so_far > payment.collected, id, NULL)) AS first_excess_id"),
        )
        .where("excess > 0")
    )


def duplicate_payments(
    spark: SparkSession, data_dir: str, max_gap: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Find payments repeated within ``max_gap`` with the same payer, merchant, amount and currency.

    Each suspected double charge is listed with the preceding paid payment. Payments without a
    valid phone number are excluded.
    """
    match_keys = [DB_ID, "merchantID", "mobileNo", "amount", "currency"]
    payments = (
        Dataset(spark, data_dir)
        .warehouse(TRANSACTION)
        .where(is_paid() & has_payer())
        .dropna(subset=["merchantID", "amount", "createdDate"])
        .select(
            *match_keys,
            "transactionID",
            "createdDate",
            epoch_micros("createdDate").alias("micros"),
        )
    )
    return (
        SkewAwareWindow(payments, match_keys, ["micros", "transactionID"])
        .annotate(payments, previous=previous_row("transactionID", "micros"))
        .where(f"micros - previous.micros <= {max_gap // timedelta(microseconds=1)}")
        .selectExpr(
            *PAYMENT_KEYS,
            "merchantID",
            "amount",
            "createdDate",
            "previous.transactionID AS previous_id",
            "(micros - previous.micros) div 1000000 AS gap_seconds",
        )
    )


def fee_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find settled payments and refunds whose payable amount is not the amount minus the fee.

    The finding is ``mismatch`` with the exact difference, or ``incomplete`` if any of the three
    values is null.
    """
    data = Dataset(spark, data_dir)

    def read_settled_rows(
        spec: TableSpec, merchant_column: str, payable_column: str
    ) -> DataFrame:
        return (
            data.warehouse(spec)
            .where(is_paid())
            .selectExpr(
                f"{string_literal(spec.name)} AS table_name",
                f"{spec.key} AS row_key",
                DB_ID,
                f"{merchant_column} AS merchantID",
                "amount",
                "feeAmount",
                f"{payable_column} AS payable",
            )
        )

    difference = expr("payable - (amount - feeAmount)")
    return (
        read_settled_rows(TRANSACTION, "merchantID", "payableAmount")
        .union(read_settled_rows(REFUND_REQUESTS, "merchantId", "payableRefund"))
        .where(~difference.eqNullSafe(0))
        .withColumn(
            "finding", when(difference.isNull(), "incomplete").otherwise("mismatch")
        )
        .withColumn("difference", difference)
    )


def payment_response_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments whose status contradicts the operator's latest response in the API log.

    Returns paid payments with a missing or unsuccessful response, and confirmed payments that are
    not marked paid.
    """
    data = Dataset(spark, data_dir)
    responses = data.warehouse(API_LOGS).where("ResponseCode IS NOT NULL")
    latest_responses = _group_by_payment(responses, "transaction_transactionID").agg(
        F.max(struct("logId", "ResponseCode")).alias("answer")
    )
    finding_sql = f"""
        CASE WHEN status = {PAID} THEN
                 CASE WHEN answer IS NULL THEN 'paid_without_answer'
                      WHEN answer.ResponseCode != '{SUCCESS_CODE}' THEN 'paid_not_confirmed'
                 END
             WHEN answer.ResponseCode = '{SUCCESS_CODE}' THEN 'confirmed_not_paid'
        END AS finding"""
    return (
        data.warehouse(TRANSACTION)
        .join(latest_responses, PAYMENT_KEYS, "left")
        .selectExpr(
            *PAYMENT_KEYS, "operatorID", "status", "amount", finding_sql, "answer.*"
        )
        .where("finding IS NOT NULL")
    )


def refund_payment_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each refund's list of payment ids and flag unmatched entries.

    Returns one row per distinct entry of ``payment_ids``: ``found`` in the refund's database,
    ``missing`` from it, or ``unreadable`` as a number.
    """
    data = Dataset(spark, data_dir)
    digits = regexp_extract("entry", r"\A[0-9]{1,18}\z", 0)
    entries = (
        data.warehouse(REFUND_REQUESTS)
        .withColumn("entry", explode(split("payment_ids", ",")))
        .groupBy("id", DB_ID, "transactionId", trim("entry").alias("entry"))
        .agg(count("*").alias("mentions"))
        .where("entry != ''")
        .withColumn("payment_id", digits.try_cast("bigint"))
    )
    payments = data.warehouse(TRANSACTION).selectExpr(
        "transactionID AS payment_id",
        DB_ID,
        "amount AS payment_amount",
        "true AS found",
    )
    return lookup_join(entries, payments, ["payment_id", DB_ID]).selectExpr(
        "id",
        DB_ID,
        "entry",
        "mentions",
        "payment_id",
        "if(payment_id IS NULL, 'unreadable', if(found, 'found', 'missing')) AS link",
        "payment_amount",
        "coalesce(payment_id = transactionId, false) AS is_main",
    )


def chargeback_rate_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank merchants each month by the share of their paid payments that were disputed.

    The ranking window runs over each month's distinct rates, as there are far fewer rates than
    merchants.
    """
    data = Dataset(spark, data_dir)
    chargebacks = _group_by_payment(data.warehouse(CHARGEBACK), "transactionId").agg(
        count("*").alias("disputes")
    )
    rates = materialize(
        data.warehouse(TRANSACTION)
        .where(is_paid())
        .dropna(subset=["merchantID", "createdDate"])
        .join(chargebacks, PAYMENT_KEYS, "left")
        .groupBy(trunc(to_date("createdDate"), "month").alias("month"), "merchantID")
        .agg(count("*").alias("paid_count"), count("disputes").alias("disputed_count"))
        .withColumn("dispute_rate", expr("disputed_count / paid_count"))
    )
    rank_window = Window.partitionBy("month").orderBy(desc("dispute_rate"))
    ranks = (
        rates.groupBy("month", "dispute_rate")
        .agg(count("*").alias("merchants"))
        .withColumn(
            "rate_rank", F.sum("merchants").over(rank_window) - col("merchants") + 1
        )
    )
    ranked = lookup_join(rates, ranks, ["month", "dispute_rate"], "inner")
    return ranked.select(*rates.columns, "rate_rank")


def operator_success_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payment success rates per operator and day, per operator, and overall.

    The success rate is paid / (paid + failed). ``level`` distinguishes a subtotal from a group
    whose operator or day is null.
    """
    daily_counts = (
        Dataset(spark, data_dir)
        .warehouse(TRANSACTION)
        .groupBy("operatorID", to_date("createdDate").alias("day"), "merchantID")
        .agg(
            count("*").alias("payment_count"),
            count_if(is_paid()).alias("paid_count"),
            count_if(col("status") == FAILED).alias("failed_count"),
        )
    )
    count_columns = ["payment_count", "paid_count", "failed_count"]
    agg_exprs = [expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns]
    agg_exprs.append(count_distinct("merchantID").alias("merchant_count"))
    detail = daily_counts.groupingSets(
        [["operatorID", "day"], ["operatorID"]], "operatorID", "day"
    ).agg(expr("if(grouping(day) = 1, 'operator', 'day') AS level"), *agg_exprs)
    # Unlike an empty grouping set, a global aggregate returns a row even for an empty table.
    total = daily_counts.agg(lit("total").alias("level"), *agg_exprs)
    return detail.unionByName(total, allowMissingColumns=True).selectExpr(
        "level",
        "operatorID",
        "day",
        *count_columns,
        "merchant_count",
        "try_divide(paid_count, paid_count + failed_count) AS success_rate",
    )


def api_response_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each operator's response codes and latency per day, from the raw response bodies.

    Latency is parsed from the integer ``latencyMs`` field of bodies that are a single JSON object.
    Other calls are counted but excluded from the latency metrics.
    """
    data = Dataset(spark, data_dir)
    calls = (
        data.warehouse(API_LOGS)
        .withColumn("body", parse_object("Response", {"latencyMs": "bigint"}))
        .withColumn("day", to_date("createdDate"))
    )
    per_payment = _group_by_payment(
        calls, "transaction_transactionID", "day", "ResponseCode"
    ).agg(
        count("*").alias("calls"),
        count("body.latencyMs").alias("timed"),
        F.sum(col("body.latencyMs").cast("decimal(19,0)")).alias("total"),
        F.max("body.latencyMs").alias("longest"),
    )
    operators = data.warehouse(TRANSACTION).select(*PAYMENT_KEYS, "operatorID")
    return (
        per_payment.join(operators, PAYMENT_KEYS, "left")
        .groupBy("day", "operatorID", "ResponseCode")
        .agg(
            expr("sum(calls) AS call_count"),
            expr("sum(timed) AS timed_count"),
            expr("try_divide(double(sum(total)), sum(timed)) AS mean_latency_ms"),
            expr("max(longest) AS max_latency_ms"),
        )
    )


def approx_active_payers(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Estimate each merchant's distinct payers over the trailing ``days`` from daily HLL sketches.

    Returns one row per merchant and day with paid payments. A payer is identified by a valid phone
    number.
    """
    daily_sketches = (
        Dataset(spark, data_dir)
        .warehouse(TRANSACTION)
        .where(is_paid() & has_payer())
        .dropna(subset=["merchantID", "createdDate"])
        .groupBy("merchantID", to_date("createdDate").alias("day"))
        .agg(
            count("*").alias("payment_count"),
            hll_sketch_agg("mobileNo", PAYER_SKETCH_BITS).alias("payers"),
        )
    )
    window = Window.partitionBy("merchantID").orderBy(unix_date("day"))
    active_payers = hll_sketch_estimate(
        hll_union_agg("payers").over(window.rangeBetween(1 - days, 0))
    )
    return daily_sketches.withColumn("active_payers", active_payers).drop("payers")


def linked_payer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group phone numbers into connected components linked by shared identity numbers.

    To avoid all-pairs edges, each phone number is linked only to the smallest one sharing its
    identity number.
    """
    payments = Dataset(spark, data_dir).warehouse(TRANSACTION).where(has_payer())
    phone = col("mobileNo").alias("node")
    pair_counts = materialize(
        payments.groupBy(phone, "cnic").agg(count("*").alias("payments"))
    )
    with_identity = pair_counts.where("cnic != ''")
    min_phones = with_identity.groupBy("cnic").agg(F.min("node").alias("peer"))
    components = connected_components(
        lookup_join(with_identity, min_phones, ["cnic"], "inner")
    )
    phones = materialize(
        pair_counts.groupBy("node")
        .agg(F.sum("payments").alias("payments"))
        .join(components, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    groups = phones.groupBy("component").agg(
        F.min("node").alias("group_id"),
        count("*").alias("group_size"),
        F.sum("payments").alias("group_payments"),
    )
    return lookup_join(phones, groups, ["component"], "inner").selectExpr(
        "node AS mobileNo", "group_id", "group_size", "group_payments"
    )


def _group_by_payment(
    child_df: DataFrame, payment_column: str, *extra_keys: str
) -> GroupedData:
    return child_df.groupBy(
        col(payment_column).alias(TRANSACTION.key), DB_ID, *extra_keys
    )
