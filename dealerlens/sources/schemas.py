"""Declared schemas of the five dealer-network tables.

Every column is nullable and no key is unique.  Objective and penetration
figures arrive as text, exactly as the source system delivers them; they are
parsed by the reports (or by the ingest jobs), never by the reader.
"""

from __future__ import annotations

from pyspark.sql.types import (DateType, DecimalType, IntegerType, LongType,
                               StringType, StructField, StructType,
                               TimestampType)

MONEY = DecimalType(16, 2)

DEALER_SALES = StructType([
    StructField("sale_id", LongType()),
    StructField("dealernumber", StringType()),
    StructField("part_number", StringType()),
    StructField("calendardate", DateType()),
    StructField("value", MONEY),
    StructField("units", IntegerType()),
    StructField("loaded_at", TimestampType()),
])

PART_CATALOG = StructType([
    StructField("part_number", StringType()),
    StructField("part_category_2", StringType()),
])

DEALER_MASTER = StructType([
    StructField("dealernumber", StringType()),
    StructField("dealername", StringType()),
    StructField("region", StringType()),
    StructField("terminationdate", DateType()),
])

DEALER_OBJECTIVES = StructType([
    StructField("dealer", StringType()),
    StructField("month", StringType()),
    StructField("sales_obj", StringType()),
    StructField("tires_tier_1_obj", StringType()),
    StructField("tires_tier_2_obj", StringType()),
    StructField("tires_tier_3_obj", StringType()),
])

DEALER_PENETRATION = StructType([
    StructField("dealer", StringType()),
    StructField("month", StringType()),
    StructField("penetration", StringType()),
])

SCHEMAS = {
    "dealer_sales": DEALER_SALES,
    "part_catalog": PART_CATALOG,
    "dealer_master": DEALER_MASTER,
    "dealer_objectives": DEALER_OBJECTIVES,
    "dealer_penetration": DEALER_PENETRATION,
}

TABLE_NAMES = tuple(SCHEMAS)

SALE_COLUMNS = tuple(f.name for f in DEALER_SALES.fields)
