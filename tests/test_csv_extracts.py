"""CSV extracts: text survives unchanged, and a bad line changes nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from lakeyard.plans.csv_extracts import load_csv_extracts

CUSTOMERS = "customer_id,extract_date,file_row,name,city,segment,country,updated_at\n"
ORDERS = "order_id,extract_date,file_row,customer_id,amount,status,updated_at\n"


def _write(folder, table, name, text):
    os.makedirs(f"{folder}/{table}", exist_ok=True)
    with open(f"{folder}/{table}/{name}.csv", "w", encoding="utf-8", newline="") as out:
        out.write(text)


def test_text_survives_and_a_bad_line_changes_nothing(spark, scratch):
    # Made-up extracts with quotes, line breaks, padding, a backslash, null and empty text.
    _write(scratch, "customers", "a", CUSTOMERS
           + '1,2024-01-01,1," A ""B"", \\\r\nC\t","",s,c,2024-01-01T07:00:00+07:00\n2,2024-01-01,2,,"Ö, x",s,c,\n')
    _write(scratch, "orders", "a", ORDERS + "7,2024-01-01,1,1,-2.50, new ,2024-01-01 00:00:00Z\n")
    got = {(r["table_name"], r["file_row"]): r for r in load_csv_extracts(spark, scratch, "t_extracts").collect()}
    first, second, order = got[("customers", 1)], got[("customers", 2)], got[("orders", 1)]
    assert (first["name"], first["city"]) == (' A "B", \\\r\nC\t', "")
    assert (second["name"], second["city"], second["updated_at"]) == (None, "Ö, x", None)
    assert order["status"] == " new " and str(order["amount"]) == "-2.50"
    assert first["updated_at"] == order["updated_at"] and first["updated_at"] is not None
    assert first["extract_date"] == dt.date(2024, 1, 1)
    for k, bad in enumerate(["8,2024-01-01,2,1,1.00,new\n", "8,2024-01-01,2,1,1.00,new,,\n", ",2024-01-01,2,1,1.00,new,\n",
                             "8,2024-01-01,2,1,much,new,\n", "8,2024-01-01,2,1,1.005,new,\n"]):
        folder = f"{scratch}/bad{k}"
        _write(folder, "customers", "a", CUSTOMERS)
        _write(folder, "orders", "a", ORDERS + bad)
        with pytest.raises(Exception):
            load_csv_extracts(spark, folder, "t_extracts").collect()
        assert spark.table("t_extracts.customers").count() == 2 and spark.table("t_extracts.orders").count() == 1
