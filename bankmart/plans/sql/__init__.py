"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``NAME.sql`` file beside this module is an independent statement of the
query ``NAME`` over the raw tables registered as views named ``customers``,
``accounts``, ``bank_transactions`` and ``branch_targets``. The tests run it
and compare its rows with the Spark query's.

A file may start with ``-- needs: a, b``; ``load`` then prefixes the shared
building blocks below (newest records, the fact, the dimensions) as CTEs.
Money ratios divide integers (hundredths) so their half-away-from-zero
rounding is exact.
"""

import os

_HERE = os.path.dirname(__file__)

# name -> (dependencies, body)
COMMON = {
    "acc_cur": ((), """
        SELECT * EXCLUDE (stored_row) FROM (
            SELECT *, row_number() OVER () AS stored_row FROM accounts)
        QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY stored_row DESC) = 1"""),
    "cust_cur": ((), """
        SELECT * EXCLUDE (stored_row) FROM (
            SELECT *, row_number() OVER () AS stored_row FROM customers)
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY stored_row DESC) = 1"""),
    "fact": (("acc_cur", "cust_cur"), """
        SELECT t.transaction_id,
               CAST(strptime(t.date, '%Y-%m-%d') AS DATE) AS date,
               t.account_id, t.customer_id,
               CASE WHEN a.account_id IS NULL THEN 'Unknown' ELSE a.product END AS product,
               t.type,
               CAST(round(CAST(t.amount AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)) AS amount,
               t.channel, t.status,
               CASE WHEN c.customer_id IS NULL THEN 'Unknown' ELSE c.region END AS region,
               CASE WHEN c.customer_id IS NULL THEN 'Unknown' ELSE c.branch END AS branch,
               CASE WHEN c.customer_id IS NULL THEN 'Unknown' ELSE c.segment END AS segment
        FROM bank_transactions t
        LEFT JOIN acc_cur a ON t.account_id = a.account_id
        LEFT JOIN cust_cur c ON t.customer_id = c.customer_id
        WHERE t.status IS DISTINCT FROM 'Failed'"""),
    "monthly": (("fact",), """
        SELECT strftime(date, '%Y-%m') AS month,
               CAST(sum(CASE WHEN type IN ('Deposit','Loan Payment','Fee','Interest')
                             THEN amount ELSE 0 END) AS DECIMAL(22,2)) AS total_revenue,
               count(*) AS total_transactions,
               count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END)
                   AS active_customers
        FROM fact GROUP BY 1"""),
    "dim_customer": ((), """
        SELECT customer_id,
               regexp_replace(segment, '^[\\s\\x{00A0}]+|[\\s\\x{00A0}]+$', '', 'g') AS segment,
               CAST(age AS INTEGER) AS age,
               CASE WHEN CAST(age AS INTEGER) <= 25 THEN '18-25'
                    WHEN CAST(age AS INTEGER) <= 40 THEN '26-40'
                    WHEN CAST(age AS INTEGER) <= 60 THEN '41-60' ELSE '60+' END AS age_group,
               region, branch,
               CAST(strptime(join_date, '%Y-%m-%d') AS DATE) AS join_date,
               CAST(DATE '2024-01-01' - CAST(strptime(join_date, '%Y-%m-%d') AS DATE) AS INTEGER)
                   AS tenure_days,
               CASE WHEN DATE '2024-01-01' - CAST(strptime(join_date, '%Y-%m-%d') AS DATE) < 365
                        THEN 'New (<1yr)'
                    WHEN DATE '2024-01-01' - CAST(strptime(join_date, '%Y-%m-%d') AS DATE) < 1095
                        THEN 'Growing (1-3yr)'
                    ELSE 'Loyal (3yr+)' END AS tenure_band
        FROM customers"""),
    "dim_account": ((), """
        SELECT account_id, customer_id, product,
               CAST(round(CAST(balance AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)) AS balance,
               CASE WHEN CAST(balance AS DECIMAL(38,18)) < 0 THEN 'Negative'
                    WHEN CAST(balance AS DECIMAL(38,18)) < 5000 THEN '<5k'
                    WHEN CAST(balance AS DECIMAL(38,18)) < 50000 THEN '<50k'
                    ELSE '50k+' END AS balance_band,
               CAST(interest_rate AS DOUBLE) AS interest_rate,
               CASE WHEN regexp_full_match(open_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                    THEN CAST(try_strptime(open_date, '%Y-%m-%d') AS DATE) END AS open_date,
               status
        FROM accounts"""),
    "targets": ((), """
        SELECT month, branch, region,
               CAST(revenue_target AS DECIMAL(18,2)) AS revenue_target,
               CAST(CAST(new_accounts_target AS DECIMAL(18,2)) AS INTEGER) AS new_accounts_target,
               CAST(loan_disbursement_target AS DECIMAL(18,2)) AS loan_disbursement_target
        FROM branch_targets"""),
}


def _collect(names, out):
    for name in names:
        deps, _ = COMMON[name]
        _collect(deps, out)
        if name not in out:
            out.append(name)
    return out


def available() -> list:
    """Names of all queries that have reference SQL."""
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))


def load(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read().strip().rstrip(";")
    first = text.splitlines()[0] if text else ""
    if not first.startswith("-- needs:"):
        return text
    needs = [n.strip() for n in first[len("-- needs:"):].split(",") if n.strip()]
    body = "\n".join(text.splitlines()[1:]).strip()
    ctes = ",\n".join(f"{n} AS ({COMMON[n][1]}\n)" for n in _collect(needs, []))
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"
