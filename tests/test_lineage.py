"""Order lines are traced to the feed lines behind them, with repeated and replaced rows among these."""

from __future__ import annotations

from saleshouse.plans.lineage import sales_lineage

# A made-up delivery.  Line 1 of each file is its header.
DELIVERY = {
    "crm/cust_info_000.csv": ["h", "7,AW7,Ann,Old,M,F,2013-01-01", "7,AW7,Ann,New,M,F,2014-01-01", "7,AW7,Ann,New,M,F,2014-01-01"],
    "crm/cust_info_001.csv": ["h", "7,AW7,Ann,New,M,F,2014-01-01", "x,AW8,bad,id,M,F,2014-01-01"],
    "crm/prd_info.csv": ["h", "1,AC-HE-HL-1,Helmet,5,R,2012-01-01,", "2,AC-HE-HL-1,Helmet,6,R,2013-01-01,", "2,AC-HE-HL-1,Helmet,6,R,2013-01-01,",
                         "3,AC-XX-HL-1,Helmet,6,R,2013-01-01,", "4,AC-HE-hl-1 ,Helmet,6,R,2012-06-01,"],
    "crm/sales_details.csv": ["h", "SO1,HL-1,7,20140101,20140102,20140103,6,1,6\r", "SO1,HL-1,7,20140101,20140102,20140103,6,1,6", "SO2,none,,20140101,20140102,20140103,6,1,6", "SO3,too,short"],
    "erp/CUST_AZ12.csv": ["h", "NASAW7,1980-01-01,F", "aw7 ,1981-01-01,M", "NASAW9,1980-01-01,F"],
    "erp/LOC_A101.csv": ["h", "AW-7,DE"],
    "erp/PX_CAT_G1V2.csv": ["h", "AC_HE,Accessories,Helmets,Yes", "AC_XX,Accessories,Others,Yes"],
}


def test_order_lines_lead_to_their_sources(spark):
    lines = [(f, n, text) for f, rows in DELIVERY.items() for n, text in enumerate(rows, 1)]
    found = sales_lineage(spark.createDataFrame(lines, "file string, line_no long, line string")).collect()
    assert all(r.source_line == DELIVERY[r.source_file][r.source_line_no - 1] for r in found)
    traced = sorted((r.line_no, r.role, r.source_file.split("/")[1], r.source_line_no) for r in found)
    behind = [("category", "PX_CAT_G1V2.csv", 2), ("category", "PX_CAT_G1V2.csv", 3), ("customer", "cust_info_000.csv", 3),
              ("demographics", "CUST_AZ12.csv", 2), ("demographics", "CUST_AZ12.csv", 3), ("location", "LOC_A101.csv", 2),
              ("product", "prd_info.csv", 3), ("product", "prd_info.csv", 5)]
    want = [(n, *b) for n in (2, 3) for b in behind] + [(n, "sales", "sales_details.csv", n) for n in (2, 3, 4)]
    assert traced == sorted(want)
    assert {r.sales_order_number for r in found} == {"SO1", "SO2"}
