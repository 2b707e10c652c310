"""SQL building blocks (DuckDB dialect) for the statements that restate each job's result.

Each job module defines a ``*_SQL`` constant stating what the job returns over
the tables registered as views under their own names. The test suite runs them
in DuckDB and compares the rows with the Spark job's output.
"""

# Clean lines: the cleaning filters, one copy per distinct line, derived columns.
CLEAN_LINES_CTE = """
clean_lines AS (
    SELECT *,
           CAST(quantity AS DECIMAL(20,0)) * unit_price AS total_amount,
           strftime(invoice_date, '%Y-%m') AS year_month,
           CAST(isodow(invoice_date) - 1 AS INTEGER) AS day_of_week,
           CAST(hour(invoice_date) AS INTEGER) AS hour
    FROM (
        SELECT DISTINCT invoice_no, stock_code, description, quantity, invoice_date,
                        unit_price, customer_id, country
        FROM invoice_lines
        WHERE customer_id IS NOT NULL
          AND NOT coalesce(starts_with(invoice_no, 'C'), false)
          AND quantity > 0 AND unit_price > 0
    )
)"""

# The rule segment of a customer from the three scores.
SEGMENT_CASE = """CASE
             WHEN r_score >= 4 AND f_score >= 4 THEN 'Champions'
             WHEN f_score >= 3 AND r_score + f_score + m_score >= 9 THEN 'Loyal Customers'
             WHEN r_score >= 3 AND f_score <= 3 AND m_score >= 3 THEN 'Potential Loyalists'
             WHEN r_score >= 4 AND f_score <= 2 THEN 'Recent Customers'
             WHEN r_score >= 3 AND f_score <= 2 THEN 'Promising'
             WHEN r_score <= 3 AND f_score <= 3 AND r_score + f_score + m_score >= 8 THEN 'Need Attention'
             WHEN r_score <= 3 AND f_score <= 2 AND m_score <= 3 THEN 'About to Sleep'
             WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
             WHEN r_score <= 2 AND f_score >= 4 THEN 'Can''t Lose Them'
             WHEN r_score <= 2 AND f_score <= 2 THEN 'Hibernating'
             WHEN r_score + f_score + m_score <= 4 THEN 'Lost'
             ELSE 'Others'
           END"""

# Customer table: recency, frequency, monetary, scores, segment, churn and logs.
RFM_CTES = (
    CLEAN_LINES_CTE
    + """,
cust AS (
    SELECT customer_id,
           count(DISTINCT invoice_no) AS frequency,
           CAST(sum(total_amount) AS DECIMAL(38,3)) AS monetary,
           max(invoice_date) AS last_purchase
    FROM clean_lines
    GROUP BY customer_id
    HAVING max(invoice_date) IS NOT NULL
),
snap AS (SELECT max(last_purchase) + INTERVAL 1 DAY AS snapshot FROM cust),
cust_r AS (
    SELECT c.*,
           CAST(floor(epoch_us(s.snapshot - c.last_purchase) / 86400000000.0) AS BIGINT) AS recency
    FROM cust c, snap s
),
edges AS (
    SELECT quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) AS e, count(*) AS n FROM cust_r
),
ranked AS (
    SELECT c.*, e.n, e.e,
           row_number() OVER (ORDER BY frequency, customer_id) AS f_pos,
           row_number() OVER (ORDER BY monetary, customer_id) AS m_pos
    FROM cust_r c, edges e
),
scored AS (
    SELECT customer_id, frequency, monetary, recency,
           CAST(5 - ((e[1] < recency)::INT + (e[2] < recency)::INT + (e[3] < recency)::INT
                     + (e[4] < recency)::INT) AS INTEGER) AS r_score,
           CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, ((f_pos - 1) * 5 + n - 2) // (n - 1)) END AS INTEGER) AS f_score,
           CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, ((m_pos - 1) * 5 + n - 2) // (n - 1)) END AS INTEGER) AS m_score
    FROM ranked
),
rfm AS (
    SELECT customer_id, frequency, monetary, recency, r_score, f_score, m_score,
           (r_score + f_score + m_score) / 3.0 AS rfm_score,
           """
    + SEGMENT_CASE
    + """ AS segment,
           CAST(recency > 90 AS INTEGER) AS churn,
           CASE WHEN recency > -1 THEN ln(1 + recency) END AS log_recency,
           ln(1 + frequency) AS log_frequency,
           CASE WHEN monetary > -1 THEN ln(1 + CAST(monetary AS DOUBLE)) END AS log_monetary
    FROM scored
)"""
)

# Latest stored score per customer (equal rows count once).
LATEST_SCORES_CTE = """
latest AS (
    SELECT customer_id, churn_prob
    FROM (
        SELECT DISTINCT customer_id, churn_prob, scored_at
        FROM churn_scores
        WHERE churn_prob IS NOT NULL
    )
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY scored_at DESC, churn_prob DESC) = 1
)"""


def with_ctes(*ctes: str) -> str:
    """Join CTE bodies into one WITH clause."""
    return "WITH " + ",".join(ctes)
