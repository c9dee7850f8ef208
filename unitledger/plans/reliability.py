"""Reliability of installed units: claims by age, warranties that end, hours left and money to set aside.

Units are followed by months in service. A life table per item holds, for each month, the
units that have been in service that long and the claims made at that age; all forecasts
read it, so the large tables are reduced once to items and months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unitledger.functions.columns import lines_total, nullif_blank
from unitledger.plans.service import SERVICE_RECORD, of_type


def _date(value) -> Column:
    return F.lit(value).cast("date")


def whole_months(start: Column, day: Column) -> Column:
    """The most months that can be added to ``start`` without passing ``day``; a day
    that a month lacks becomes its last day."""
    months = (F.year(day) - F.year(start)) * 12 + F.month(day) - F.month(start)
    return months - F.when(F.add_months(start, months) > day, 1).otherwise(0)


def installed_units(serials: DataFrame, notes: DataFrame, as_of) -> DataFrame:
    """Serials on a submitted installation note of ``as_of`` or earlier, with their item,
    installation date, months in service and the end of their longer warranty."""
    installed = notes.where((F.col("docstatus") == 1) & (F.col("inst_date") <= _date(as_of))).select(
        F.col("name").alias("note"), "inst_date"
    )
    return serials.join(installed, F.col("installation__note_cf") == F.col("note")).select(
        serials["name"].alias("serial_no"),
        "item_code",
        "inst_date",
        whole_months(F.col("inst_date"), _date(as_of)).alias("age"),
        F.greatest("parts_warranty_expiry_date_cf", "labor_warranty_expiry_date_cf").alias("covered_until"),
    )


def claims_by_months_in_service(units: DataFrame, docs: DataFrame, as_of) -> DataFrame:
    """Life table per item: units that reached each month in service and the claims made in it.

    ``units`` comes from :func:`installed_units`. A claim is a submitted service record of a
    unit received between its installation and ``as_of``; repeated claims all count. Months run
    without gaps to the highest age of the item's units. ``cumulative_rate`` adds up the claims
    per unit of all months so far.
    """
    claims = of_type(docs, SERVICE_RECORD).where(F.col("docstatus") == 1).select(
        "serial_no", F.to_date("received_date").alias("received")
    )
    claimed = (
        claims.join(units, "serial_no")
        .where(F.col("received").between(F.col("inst_date"), _date(as_of)))
        .groupBy("item_code", whole_months(F.col("inst_date"), F.col("received")).alias("month_in_service"))
        .agg(F.count(F.lit(1)).alias("claims"))
    )
    aged = units.groupBy("item_code", F.col("age").alias("month_in_service")).agg(F.count(F.lit(1)).alias("reached"))
    months = aged.groupBy("item_code").agg(F.max("month_in_service").alias("_last")).select(
        "item_code", F.explode(F.sequence(F.lit(0), F.col("_last"))).alias("month_in_service")
    )
    keys = ["item_code", "month_in_service"]
    # A unit that reached a month was at risk in all months before it too.
    from_end = Window.partitionBy("item_code").orderBy(F.desc("month_in_service"))
    so_far = Window.partitionBy("item_code").orderBy("month_in_service")
    return (
        months.join(aged, keys, "left")
        .join(claimed, keys, "left")
        .select(
            *keys,
            F.sum(F.coalesce("reached", F.lit(0))).over(from_end).alias("units"),
            F.coalesce("claims", F.lit(0)).alias("claims"),
        )
        .withColumn("claim_rate", F.col("claims") / F.col("units"))
        .withColumn("cumulative_rate", F.sum("claim_rate").over(so_far))
    )


def cost_per_claim(docs: DataFrame, purchases: DataFrame) -> DataFrame:
    """One row: what submitted purchase invoices repaid per submitted service record they name."""
    records = of_type(docs, SERVICE_RECORD).where(F.col("docstatus") == 1).select(F.col("name").alias("record"))
    repaid = purchases.where(F.col("docstatus") == 1).select(
        F.col("dc_service_record_cf").alias("record"), lines_total("items", "base_rate").alias("amount")
    )
    per_record = repaid.join(records, "record", "left_semi").groupBy("record").agg(F.sum("amount").alias("amount"))
    return per_record.agg(F.coalesce(F.avg(F.col("amount").cast("double")), F.lit(0.0)).alias("cost_per_claim"))


def warranty_reserve(units: DataFrame, life_table: DataFrame, claim_cost: DataFrame, as_of) -> DataFrame:
    """Money to set aside per item for claims still to come on units under warranty.

    Each covered unit is expected to claim at its item's rate in every month from its present age
    to the end of its warranty; months that no unit has reached count with the item's
    average rate. Units of the same age and remaining cover are counted first.
    """
    covered = (
        units.where(F.col("covered_until") > _date(as_of))
        .groupBy("item_code", "age", whole_months(F.col("inst_date"), F.col("covered_until")).alias("end_age"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    rates = life_table.groupBy("item_code").agg(
        (F.sum("claims") / F.sum("units")).alias("average"),
        F.max("month_in_service").alias("last"),
        F.sort_array(F.collect_list(F.struct("month_in_service", "cumulative_rate"))).alias("months"),
    )

    def up_to(age: Column) -> Column:
        return F.element_at("months", age + 1)["cumulative_rate"]

    known = up_to(F.least("end_age", "last")) - up_to(F.col("age"))
    beyond = F.greatest(F.col("end_age") - F.col("last"), F.lit(0)) * F.col("average")
    per_item = covered.join(rates, "item_code").groupBy("item_code").agg(
        F.sum("n").alias("covered_units"), F.sum(F.col("n") * (known + beyond)).alias("expected_claims")
    )
    return per_item.withColumn("cost_per_claim", claim_cost.scalar()).withColumn(
        "reserve", F.col("expected_claims") * F.col("cost_per_claim")
    )


def warranty_expiry_calendar(serials: DataFrame, as_of) -> DataFrame:
    """Installed serials whose parts or labour warranty ends from ``as_of`` on, per month, item and end customer.

    A serial counts once per month, in both months if its warranties end in different ones.
    An empty end customer is shown as NULL.
    """
    ends = {
        "parts": F.col("parts_warranty_expiry_date_cf"),
        "labor": F.col("labor_warranty_expiry_date_cf"),
    }
    months = {kind: F.when(end >= _date(as_of), F.trunc(end, "month")) for kind, end in ends.items()}
    ending = serials.where(F.col("installation__note_cf").isNotNull()).select(
        "item_code",
        nullif_blank("end_customer_cf").alias("end_customer"),
        *[m.alias(kind) for kind, m in months.items()],
        F.explode(F.array_distinct(F.array_compact(F.array(*months.values())))).alias("month"),
    )
    return ending.groupBy("month", "item_code", "end_customer").agg(
        F.count_if(F.col("parts") == F.col("month")).alias("parts_ending"),
        F.count_if(F.col("labor") == F.col("month")).alias("labor_ending"),
        F.count(F.lit(1)).alias("serials"),
    )


def warranty_hours_remaining(serials: DataFrame, docs: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Warranty hours of each serial less the latest heater hours read at a service.

    The latest reading counts even if an earlier one was higher, as after a meter was
    exchanged; of readings at the same time the highest counts. Serials without a reading stay.
    """
    services = docs.where(F.col("docstatus") == 1).select("name", "serial_no", "received_date")
    latest = (
        diagnoses.where(F.col("consumed_heater_hours") > 0)
        .join(services, "name")
        .groupBy("serial_no")
        .agg(F.max(F.struct("received_date", "consumed_heater_hours")).alias("reading"))
    )
    hours = F.col("reading.consumed_heater_hours")
    return (
        serials.where(F.col("total_warranty_hours_cf") > 0)
        .select(F.col("name").alias("serial_no"), F.col("total_warranty_hours_cf").alias("warranty_hours"))
        .join(latest, "serial_no", "left")
        .select(
            "serial_no",
            "warranty_hours",
            hours.alias("heater_hours"),
            F.to_date("reading.received_date").alias("reading_date"),
            (F.col("warranty_hours").cast("long") - hours).alias("remaining_hours"),
        )
    )
