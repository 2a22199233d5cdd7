"""Growth beyond the range of its column; the amounts are made up."""

from decimal import Decimal

from claimledger.plans.analytics import top_growth


def test_growth_out_of_range_ranks_first_as_null(spark):
    fact = spark.sql("""
        SELECT cnpj, 'a.zip' AS archive, 'm.csv' AS member, CAST(line_no AS bigint) AS line_no,
               to_date(day) AS event_date, quarter(to_date(day)) AS quarter, CAST(amount AS decimal(18,2)) AS amount
        FROM VALUES ('1', 2, '2023-01-01', '0.01'), ('1', 3, '2023-04-01', '9999999999999999.99'),
                    ('2', 4, '2023-01-01', '10.00'), ('2', 5, '2023-04-01', '15.00') AS t(cnpj, line_no, day, amount)""")
    dim = spark.createDataFrame([("1", "Extreme"), ("2", "Plain")], "cnpj string, legal_name string")
    found = [(r.legal_name, r.growth_pct) for r in top_growth(fact, dim).collect()]
    assert found == [("Extreme", None), ("Plain", Decimal("50.00"))]
