import pytest


def test_bridge_walks_over_every_group_of_the_chart(spark):
    import datetime as dt

    from spark_pnl.operators.measures import variance_bridge

    accounts = spark.createDataFrame(
        [("4001", "Revenue", 1), ("6001", "Opex", 2), ("8001", "Tax", 3)], "account_code string, pnl_group string, sort_order int"
    ).selectExpr("*", "pnl_group AS level1", "account_code AS level2")
    gl = spark.createDataFrame(
        [(dt.date(2024, 1, 31), s, a, n) for s, a, n in
         [("Budget", "4001", 10), ("Actual", "4001", 12), ("Actual", "8001", -3), ("Budget", "6001", -1), ("Actual", "6001", -1)]],
        "month_end_date date, scenario string, account_code string, amount int",
    )
    gl = gl.withColumn("amount", gl["amount"].cast("decimal(18,2)"))
    walk = [(r.step_label, int(r.delta), int(r.start_value), int(r.end_value)) for r in variance_bridge(gl, accounts).orderBy("step_order").collect()]
    assert walk == [("Budget", 9, 0, 9), ("Revenue", 2, 9, 11), ("Opex", 0, 11, 11), ("Tax", -3, 11, 8), ("Actual", 8, 0, 8)]
