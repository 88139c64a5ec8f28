"""Declared schemas of the raw feeds and of the curated sales table.

Columns are bound by name, never by position, so a feed with extra or
reordered columns still reads correctly.
"""

from pyspark.sql import types as T

STORE_REPORTS = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("Store", T.LongType()),
    T.StructField("DayOfWeek", T.IntegerType()),
    T.StructField("Date", T.StringType()),
    T.StructField("Sales", T.LongType()),
    T.StructField("Customers", T.LongType()),
    T.StructField("Open", T.IntegerType()),
    T.StructField("Promo", T.IntegerType()),
    T.StructField("StateHoliday", T.StringType()),
    T.StructField("SchoolHoliday", T.IntegerType()),
    T.StructField("sent_at", T.TimestampType()),
])

STORE_MASTER = T.StructType([
    T.StructField("Store", T.LongType()),
    T.StructField("StoreType", T.StringType()),
    T.StructField("Assortment", T.StringType()),
    T.StructField("CompetitionDistance", T.DoubleType()),
    T.StructField("CompetitionOpenSinceMonth", T.IntegerType()),
    T.StructField("CompetitionOpenSinceYear", T.IntegerType()),
    T.StructField("Promo2", T.IntegerType()),
    T.StructField("Promo2SinceWeek", T.IntegerType()),
    T.StructField("Promo2SinceYear", T.IntegerType()),
    T.StructField("PromoInterval", T.StringType()),
])

SUPPLY_TERMS = T.StructType([
    T.StructField("terms_id", T.LongType()),
    T.StructField("Store", T.LongType()),
    T.StructField("lead_time_days", T.DoubleType()),
    T.StructField("lead_time_std", T.DoubleType()),
    T.StructField("service_level", T.DoubleType()),
    T.StructField("ordering_cost", T.DoubleType()),
    T.StructField("holding_cost", T.DoubleType()),
    T.StructField("effective_at", T.TimestampType()),
    T.StructField("recorded_at", T.TimestampType()),
    T.StructField("comment", T.StringType()),
])

STOCK_POSITIONS = T.StructType([
    T.StructField("position_id", T.LongType()),
    T.StructField("Store", T.LongType()),
    T.StructField("counted_at", T.TimestampType()),
    T.StructField("on_hand", T.DoubleType()),
])

PROMO_CALENDAR = T.StructType([
    T.StructField("Store", T.LongType()),
    T.StructField("Date", T.DateType()),
    T.StructField("Promo", T.IntegerType()),
    T.StructField("StateHoliday", T.StringType()),
    T.StructField("SchoolHoliday", T.IntegerType()),
])

SCENARIOS = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("demand_multiplier", T.DoubleType()),
    T.StructField("lead_time_delta_days", T.DoubleType()),
    T.StructField("service_level", T.DoubleType()),
    T.StructField("note", T.StringType()),
])

RAW_SCHEMAS = {
    "store_reports": STORE_REPORTS,
    "store_master": STORE_MASTER,
    "supply_terms": SUPPLY_TERMS,
    "stock_positions": STOCK_POSITIONS,
    "stock_count_history": STOCK_POSITIONS,
    "promo_calendar": PROMO_CALENDAR,
    "scenarios": SCENARIOS,
}

# The twelve curated columns, in order.
CURATED = T.StructType([
    T.StructField("store", T.LongType()),
    T.StructField("ds", T.DateType()),
    T.StructField("day_of_week", T.ByteType()),
    T.StructField("sales", T.DoubleType()),
    T.StructField("customers", T.DoubleType()),
    T.StructField("open", T.ByteType()),
    T.StructField("promo", T.ByteType()),
    T.StructField("state_holiday", T.ByteType()),
    T.StructField("school_holiday", T.ByteType()),
    T.StructField("store_type", T.StringType()),
    T.StructField("assortment", T.StringType()),
    T.StructField("competition_distance", T.DoubleType()),
])

CURATED_COLUMNS = [f.name for f in CURATED.fields]
