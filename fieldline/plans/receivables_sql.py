"""Reference SQL (DuckDB dialect) for the receivables statements; see ``facts_sql``."""


def _sum(c: str) -> str:
    return f"CAST(coalesce(sum({c}), 0) AS DECIMAL(18,2)) AS {c}"


RECEIVABLES_DETAIL = """
WITH st AS (
  SELECT store_id, store_lb FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id
      ORDER BY update_hour DESC NULLS LAST, store_lb ASC NULLS LAST) AS rn
    FROM outlets WHERE store_id IS NOT NULL) WHERE rn = 1)
SELECT b.balance_id, b.work_date, b.npp_id, b.store_id, st.store_lb, b.product_id, p.product_lb,
       b.received, b.returned, b.money, b.discount, b.paymented, b.balance_now, b.work_date_last
FROM balance_lines b LEFT JOIN st ON b.store_id = st.store_id
LEFT JOIN products p ON b.product_id = p.product_id"""

RECEIVABLES_MONTHLY = """
SELECT npp_id, store_id, product_id, date_trunc('month', work_date)::DATE AS month, """ + ", ".join(
    _sum(c) for c in ["received", "returned", "inventory", "money", "discount", "paymented", "balance_now"]) + """,
       count(*) AS n_rows
FROM balance_lines GROUP BY ALL"""

RECEIVABLES_BY_ORDER = """
SELECT npp_id, store_id, sales_code, work_date, """ + ", ".join(
    _sum(c) for c in ["money", "discount", "paymented", "balance_now"]) + """,
       count(DISTINCT product_id) AS n_skus
FROM balance_lines GROUP BY ALL"""

RECEIVABLES_AGING = """
WITH aged AS (
  SELECT *, date_diff('day', work_date, (SELECT max(work_date) FROM balance_lines)) AS age FROM balance_lines WHERE balance_now != 0)
SELECT npp_id, store_id, coalesce(sum(balance_now) FILTER (age <= 30), 0) AS due_0_30,
       coalesce(sum(balance_now) FILTER (age BETWEEN 31 AND 60), 0) AS due_31_60,
       coalesce(sum(balance_now) FILTER (age BETWEEN 61 AND 90), 0) AS due_61_90, coalesce(sum(balance_now) FILTER (age > 90), 0) AS due_over_90,
       sum(balance_now) AS balance, min(work_date) AS oldest_date, count(*) AS n_lines
FROM aged GROUP BY ALL"""
