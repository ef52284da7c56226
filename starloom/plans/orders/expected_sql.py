"""Expected results of the order jobs, written as simple, independent DuckDB reference queries."""

_RESOLVED_CTE = """resolved AS (
    SELECT *, year(o_orderdate)::INT AS order_year, l_extendedprice * (1 - l_discount) AS net
    FROM lineitem JOIN orders ON o_orderkey = l_orderkey JOIN customer ON c_custkey = o_custkey
    JOIN nation ON n_nationkey = c_nationkey LEFT JOIN region ON r_regionkey = n_regionkey
    JOIN part ON p_partkey = l_partkey JOIN supplier ON s_suppkey = l_suppkey
    WHERE o_orderdate IS NOT NULL
)"""


def _round_to_cents_sql(price: str) -> str:
    return f"try_cast({price}::VARCHAR AS DECIMAL(38, 2))"


ORDER_FACTS = f"""WITH {_RESOLVED_CTE}
SELECT l_orderkey AS order_key, l_linenumber AS line_number, c_custkey AS customer_key, s_suppkey AS supplier_key,
       p_partkey AS part_key, n_nationkey AS nation_key, o_orderdate::DATE AS date_key, l_quantity AS quantity,
       net AS net_amount
FROM resolved
"""

ORDER_SUMMARY = f"""WITH {_RESOLVED_CTE}
SELECT (4 - bit_count(grouping(order_year, r_name, n_name, p_type)))::INT AS depth, order_year, r_name AS region_name,
       n_name AS nation_name, p_type AS part_type, count(*) AS line_count, count(DISTINCT o_orderkey) AS order_count,
       count(DISTINCT c_custkey) AS customer_count, sum(net) AS net_amount
FROM resolved GROUP BY ROLLUP (order_year, r_name, n_name, p_type) HAVING count(*) > 0
"""

PERIOD_GROWTH = f"""
WITH monthly AS (
    SELECT n_nationkey AS nation_key, date_trunc('month', o_orderdate)::DATE AS month_start, count(*) AS order_count,
           sum({_round_to_cents_sql("o_totalprice")}) AS amount
    FROM orders JOIN customer ON c_custkey = o_custkey JOIN nation ON n_nationkey = c_nationkey
    WHERE o_orderdate IS NOT NULL AND isfinite(o_totalprice) GROUP BY ALL
)
SELECT m.*, sum(m.amount) OVER (PARTITION BY m.nation_key, year(m.month_start) ORDER BY m.month_start) AS year_to_date,
       p.amount AS prior_year_amount, m.amount::DOUBLE / nullif(p.amount, 0)::DOUBLE AS growth_factor
FROM monthly m LEFT JOIN monthly p ON p.nation_key = m.nation_key AND p.month_start = m.month_start - INTERVAL 1 YEAR
"""

TOP_PARTS = f"""
WITH sales AS (
    SELECT r_name AS region_name, year(o_orderdate)::INT AS order_year, p_partkey AS part_key, p_name AS part_name,
           sum({_round_to_cents_sql("l_extendedprice")}) AS amount
    FROM lineitem JOIN orders ON o_orderkey = l_orderkey JOIN customer ON c_custkey = o_custkey
    JOIN nation ON n_nationkey = c_nationkey JOIN region ON r_regionkey = n_regionkey JOIN part ON p_partkey = l_partkey
    WHERE o_orderdate IS NOT NULL AND isfinite(l_extendedprice) GROUP BY ALL
)
SELECT region_name, order_year, (row_number() OVER (market ORDER BY amount DESC, part_key))::INT AS rank_no, part_key,
       part_name, amount, amount::DOUBLE / nullif(sum(amount) OVER market, 0)::DOUBLE AS amount_share
FROM sales WINDOW market AS (PARTITION BY region_name, order_year) QUALIFY rank_no <= 10
"""

REPORT_PAGES = f"""WITH {_RESOLVED_CTE}
SELECT entry[1] AS page, entry[2] AS member_key, entry[3] AS label, count(DISTINCT o_orderkey) AS order_count,
       count(*) AS line_count, sum(l_quantity) AS quantity, sum({_round_to_cents_sql("net")}) AS net_amount
FROM (
    SELECT *, unnest([
        ['by_customer', c_custkey::VARCHAR, c_name], ['by_employee', s_suppkey::VARCHAR, s_name],
        ['by_stock_item', p_partkey::VARCHAR, p_name], ['by_city', n_nationkey::VARCHAR, n_name],
        ['by_date', o_orderdate::DATE::VARCHAR, dayname(o_orderdate)]]) AS entry
    FROM resolved
)
GROUP BY ALL
"""
