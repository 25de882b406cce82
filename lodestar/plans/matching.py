"""How payments count for enrolments.

A payment counts for an enrolment of the same student and course dated on or
before the payment. Listing the counting pairs needs the join itself; the
questions "is there any counting payment?" and "does this payment count at
all?" only need one aggregate row per (student, course), so those jobs join
against that aggregate instead of materialising the pairs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions import MONEY, MONEY_SUM, is_missing, to_money
from lodestar.operators.joins import range_left_join, sized_broadcast

PAIR = ["student_id", "course_id"]


def payment_matches(enrolments: DataFrame, payments: DataFrame) -> DataFrame:
    """Every (enrolment, payment) pair where the payment counts for the enrolment."""
    e = enrolments.select("enrolment_id", *PAIR, "enrolment_date", "semester")
    p = payments.select("payment_id", *PAIR, "payment_date", "amount", "payment_method")
    cond = (e.student_id == p.student_id) & (e.course_id == p.course_id) & (p.payment_date >= e.enrolment_date)
    return e.join(p, cond, "inner").select(
        e.enrolment_id, p.payment_id, e.student_id, e.course_id, e.enrolment_date, p.payment_date, p.amount,
        p.payment_method, e.semester, F.datediff(p.payment_date, e.enrolment_date).alias("days_after"))


def unpaid_enrolments(enrolments: DataFrame, payments: DataFrame) -> DataFrame:
    """Enrolments no payment counts for; paid_early when the pair has only earlier payments.

    With no counting payment, any payment of the same student and course must
    be dated before the enrolment, so both flags follow from the pair's latest
    payment date.
    """
    last = payments.groupBy(*PAIR).agg(F.max("payment_date").alias("_last_paid"))
    return (
        enrolments.join(last, PAIR, "left")
        .where(F.col("_last_paid").isNull() | (F.col("_last_paid") < F.col("enrolment_date")))
        .select("enrolment_id", *PAIR, "enrolment_date", "semester", "status",
                F.col("_last_paid").isNotNull().alias("paid_early"))
    )


def unmatched_payments(enrolments: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments that count for no enrolment: early (all enrolments later) or no_enrolment."""
    first = enrolments.groupBy(*PAIR).agg(F.min("enrolment_date").alias("_first_enrolled"))
    return (
        payments.join(first, PAIR, "left")
        .where(F.col("_first_enrolled").isNull() | (F.col("_first_enrolled") > F.col("payment_date")))
        .select("payment_id", *PAIR, "payment_date", "amount",
                F.when(F.col("_first_enrolled").isNotNull(), "early").otherwise("no_enrolment").alias("reason"))
    )


def multiply_counted_payments(matches: DataFrame) -> DataFrame:
    """Payments counting for two or more enrolments, booked once per enrolment."""
    return (
        matches.groupBy("payment_id", *PAIR, "amount").agg(F.count(F.lit(1)).alias("n_enrolments"))
        .where(F.col("n_enrolments") >= 2)
        .withColumn("booked_amount", (F.col("amount") * F.col("n_enrolments")).cast(MONEY_SUM))
    )


def days_to_first_payment(matches: DataFrame, enrolments: DataFrame) -> DataFrame:
    first = matches.groupBy("enrolment_id", "enrolment_date").agg(F.min("payment_date").alias("first_payment_date"))
    return (
        first.join(enrolments.select("enrolment_id", "semester"), "enrolment_id")
        .select("enrolment_id", "semester", "first_payment_date",
                F.datediff("first_payment_date", "enrolment_date").alias("days_to_first_payment"))
    )


def instalments_per_enrolment(enrolments: DataFrame, payments: DataFrame) -> DataFrame:
    """Enrolments by number of counting payments (zero included), with their amounts."""
    e = enrolments.select("enrolment_id", *PAIR, "enrolment_date")
    p = payments.select(*PAIR, "payment_id", "payment_date", "amount")
    per_enrolment = (
        range_left_join(e, p, PAIR, "enrolment_date", "payment_date")
        .groupBy("enrolment_id")
        .agg(F.count("payment_id").alias("n_payments"), F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"))
    )
    return per_enrolment.groupBy("n_payments").agg(
        F.count(F.lit(1)).alias("enrolments"), F.sum("amount").cast(MONEY_SUM).alias("amount"))


def revenue_by_payment_method(matches: DataFrame) -> DataFrame:
    """Booked revenue per payment method: a payment counting twice adds twice."""
    return matches.groupBy("payment_method").agg(
        F.countDistinct("payment_id").alias("payments"), F.sum("amount").cast(MONEY_SUM).alias("booked_revenue"))


def payment_method_mix_by_semester(matches: DataFrame) -> DataFrame:
    """Each payment method's share of a semester's booked revenue; no share where that sums to zero."""
    booked = matches.groupBy("semester", "payment_method").agg(F.sum("amount").cast(MONEY_SUM).alias("booked_revenue"))
    total = F.sum("booked_revenue").over(Window.partitionBy("semester")).cast(MONEY_SUM)
    share = F.col("booked_revenue").cast("double") / F.col("semester_revenue").cast("double")
    return booked.withColumn("semester_revenue", total).withColumn(
        "revenue_share", F.when(F.col("semester_revenue") != 0, share))


def refunds_per_course(payments: DataFrame) -> DataFrame:
    """Refunds (negative amounts) per course, matched or not."""
    return (
        payments.where(F.col("amount") < F.lit(0).cast(MONEY))
        .groupBy("course_id").agg(
            F.count(F.lit(1)).alias("refunds"),
            F.sum("amount").cast(MONEY_SUM).alias("refunded_amount"),
            F.countDistinct("student_id").alias("payers"))
    )


# Sums and counts without listing the pairs --------------------------------

def swept(enrolments: DataFrame, payments: DataFrame) -> DataFrame:
    """Enrolments and payments in one frame, each knowing what counts for it.

    Per student and course, all rows are gone through once in date order,
    enrolments before payments of the same day. ``n_enrolments`` of a payment is
    how many enrolments it counts for; ``amount_paid`` of an enrolment is the sum
    of the payments that count for it. Rows of the other kind have the id null.
    """
    rows = enrolments.select(
        "enrolment_id", F.lit(None).cast("long").alias("payment_id"), *PAIR, F.col("enrolment_date").alias("day"),
        F.lit(0).cast(MONEY).alias("amount"), "semester").unionByName(payments.select(
            F.lit(None).cast("long").alias("enrolment_id"), "payment_id", *PAIR, F.col("payment_date").alias("day"), "amount",
            F.lit(None).cast("string").alias("semester")))
    order = Window.partitionBy(*PAIR).orderBy("day", F.col("payment_id").isNotNull())
    return rows.withColumn("n_enrolments", F.count("enrolment_id").over(
        order.rowsBetween(Window.unboundedPreceding, 0))).withColumn("amount_paid", F.sum("amount").over(
            order.rowsBetween(0, Window.unboundedFollowing)).cast(MONEY_SUM))


def payment_revenue_reconciliation(enrolments: DataFrame, payments: DataFrame) -> DataFrame:
    """Per month of payment: money received, not booked, booked again, and booked in the fact."""
    paid = swept(enrolments, payments).where(F.col("payment_id").isNotNull())
    n = F.col("n_enrolments")

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast(MONEY_SUM)

    return paid.groupBy(F.year("day").alias("year"), F.month("day").alias("month")).agg(
        total(F.col("amount")).alias("received"), total(F.when(n == 0, F.col("amount"))).alias("unbooked"),
        total(F.when(n > 1, F.col("amount") * (n - 1))).alias("rebooked")).withColumn(
        "booked", (F.col("received") - F.col("unbooked") + F.col("rebooked")).cast(MONEY_SUM))


def course_fees(fees: DataFrame) -> DataFrame:
    """``course_id`` and ``course_fee``, read from the exported text ``fee``: missing, no number or too large is no fee."""
    return fees.select("course_id", F.when(~is_missing("fee"), to_money("fee")).alias("course_fee"))


def course_fee_reconciliation(enrolments: DataFrame, payments: DataFrame, fees: DataFrame) -> DataFrame:
    """Per enrolment, what was paid for it against the fee of its course.

    ``fees`` has the columns course_id and fee, the fee as exported text.
    """
    difference = (F.col("amount_paid") - F.col("course_fee")).cast(MONEY_SUM)
    state = (F.when(F.col("difference") < 0, "underpaid").when(F.col("difference") > 0, "overpaid")
             .when(F.col("difference") == 0, "settled").otherwise("no_fee"))
    return swept(enrolments, payments).where(F.col("enrolment_id").isNotNull()).join(
        sized_broadcast(course_fees(fees)), "course_id", "left").withColumn("difference", difference).select(
        "enrolment_id", *PAIR, "semester", "course_fee", "amount_paid", "difference", state.alias("fee_state"))


def student_lifetime_revenue(enrolments: DataFrame, payments: DataFrame, students: DataFrame) -> DataFrame:
    """Per enrolled student: booked revenue and refunds, each payment as often as it is booked, and first and last semester."""
    booked = F.col("amount") * F.col("n_enrolments")
    held = F.when(F.col("enrolment_id").isNotNull(), F.struct("day", "semester"))

    def total(wanted: Column) -> Column:
        return F.coalesce(F.sum(F.when(wanted & F.col("payment_id").isNotNull(), booked)), F.lit(0)).cast(MONEY_SUM)

    sums = swept(enrolments, payments).groupBy("student_id").agg(
        total(F.col("amount") > 0).alias("booked_revenue"), total(F.col("amount") < 0).alias("refunds"),
        F.min(held).alias("first"), F.max(held).alias("last")).where(F.col("first").isNotNull())
    names = students.select("student_id", F.concat("first_name", F.lit(" "), "last_name").alias("full_name"))
    return sums.join(names, "student_id").select(
        "student_id", "full_name", "booked_revenue", "refunds",
        (F.col("booked_revenue") + F.col("refunds")).cast(MONEY_SUM).alias("net_paid"),
        F.col("first.semester").alias("first_semester"), F.col("last.semester").alias("last_semester"))


# Days a debit has been due: (column, first day, last day).
AGES = (("due_0_30", 0, 30), ("due_31_60", 31, 60), ("due_61_90", 61, 90), ("due_over_90", 91, None))


def unpaid_fee_ageing(enrolments: DataFrame, payments: DataFrame, fees: DataFrame, statement: date | None = None) -> DataFrame:
    """What each student owes per course at the statement date, by how long it has been due.

    Fees of enrolments that were not withdrawn and refunds are owed; all payments
    of the student for the course settle them together, oldest first. The
    statement date is by default that of the latest entry; later entries do not count.
    """
    charged = enrolments.where("status != 'WITHDRAWN'").join(sized_broadcast(course_fees(fees)), "course_id").where("course_fee > 0")
    entries = charged.select(*PAIR, F.col("enrolment_date").alias("day"), F.col("course_fee").alias("owed"), F.lit(0).alias("paid")).unionByName(
        payments.where("amount != 0").select(*PAIR, F.col("payment_date").alias("day"), F.greatest(-F.col("amount"), F.lit(0)).alias("owed"),
                                             F.greatest("amount", F.lit(0)).alias("paid")))
    daily = entries.groupBy(*PAIR, "day").agg(*[F.sum(c).cast(MONEY_SUM).alias(c) for c in ("owed", "paid")])
    if statement is None:
        daily = daily.checkpoint()
        statement = daily.agg(F.max("day")).first()[0]
    at = F.lit(statement).cast("date")
    pair = Window.partitionBy(*PAIR)
    owed_so_far = F.sum("owed").over(pair.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    open_part = F.least("owed", F.greatest(owed_so_far - F.sum("paid").over(pair), F.lit(0)))
    left = daily.where(F.col("day") <= at).withColumn("due", open_part).where("due > 0").withColumn("age", F.datediff(at, "day"))

    def part(first: int, last: int | None) -> Column:
        within = F.col("age") >= first if last is None else F.col("age").between(first, last)
        return F.sum(F.when(within, F.col("due")).otherwise(0)).cast(MONEY_SUM)

    return left.groupBy(*PAIR).agg(F.sum("due").cast(MONEY_SUM).alias("total_due"), *[part(a, b).alias(n) for n, a, b in AGES],
                                   F.min("day").alias("oldest_due_date"))
