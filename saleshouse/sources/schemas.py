"""Schemas of the six source feeds (bronze) and of the cleaned tables (silver).

Bronze tables are typed but untransformed copies of the feeds, every column nullable.  Feeds bind
their fields by position, so the column order here is the field order of each CSV file.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
}


def _struct(ddl: str) -> StructType:
    """A flat, all-nullable schema from a ``name type, ...`` list of the simple types above."""
    fields = []
    for item in ddl.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

BRONZE_DDL = {
    "crm_cust_info": (
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date"
    ),
    "crm_prd_info": (
        "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz"
    ),
    "crm_sales_details": (
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, sls_ship_dt int, "
        "sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"
    ),
    "erp_cust_az12": "cid string, bdate date, gen string",
    "erp_loc_a101": "cid string, cntry string",
    "erp_px_cat_g1v2": "id string, cat string, subcat string, maintenance string",
}

BRONZE_TABLES = list(BRONZE_DDL)

# Feed file base names (without part suffix and extension) and the bronze table each one loads.
FEED_TABLES = {
    "cust_info": "crm_cust_info",
    "prd_info": "crm_prd_info",
    "sales_details": "crm_sales_details",
    "cust_az12": "erp_cust_az12",
    "loc_a101": "erp_loc_a101",
    "px_cat_g1v2": "erp_px_cat_g1v2",
}

SILVER_DDL = {
    "crm_cust_info": BRONZE_DDL["crm_cust_info"],
    "crm_prd_info": (
        "prd_id bigint, prd_key string, prd_cat_id string, prd_sl_key string, prd_nm string, prd_cost int, "
        "prd_line string, prd_start_dt date, prd_end_dt date"
    ),
    "crm_sales_details": (
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, sls_ship_dt date, "
        "sls_due_dt date, sls_sales int, sls_quantity int, sls_price int"
    ),
    "erp_cust_az12": BRONZE_DDL["erp_cust_az12"],
    "erp_loc_a101": BRONZE_DDL["erp_loc_a101"],
    "erp_px_cat_g1v2": BRONZE_DDL["erp_px_cat_g1v2"],
}

LOAD_STAMP_COLUMN = "dwh_create_date"


def bronze_schema(table: str) -> StructType:
    return _struct(BRONZE_DDL[table])


def silver_schema(table: str) -> StructType:
    return _struct(SILVER_DDL[table])
