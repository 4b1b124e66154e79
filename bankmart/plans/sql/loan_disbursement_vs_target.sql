-- needs: fact, targets
WITH d AS (
    SELECT strftime(date, '%Y-%m') AS month, branch, CAST(sum(amount) AS DECIMAL(22,2)) AS disbursed,
           count(*) AS loans
    FROM fact WHERE product IN ('Personal Loan', 'Mortgage') AND type IN ('Withdrawal', 'Transfer')
    GROUP BY 1, 2
), j AS (
    SELECT t.month, t.branch, t.region, CAST(coalesce(d.disbursed, 0) AS DECIMAL(22,2)) AS disbursed_amount,
           coalesce(d.loans, 0) AS disbursements,
           CAST(t.loan_disbursement_target AS DECIMAL(22,2)) AS loan_disbursement_target
    FROM targets t LEFT JOIN d ON d.month = t.month AND d.branch = t.branch
)
SELECT month, branch, region, disbursed_amount, disbursements, loan_disbursement_target,
       CASE WHEN loan_disbursement_target <> 0 THEN CAST(CAST(
           sign(disbursed_amount) * sign(loan_disbursement_target)
           * ((2 * abs(CAST(disbursed_amount * 100 AS HUGEINT)) * 1000
               + abs(CAST(loan_disbursement_target * 100 AS HUGEINT)))
              // (2 * abs(CAST(loan_disbursement_target * 100 AS HUGEINT))))
           AS DECIMAL(38,0)) / 10 AS DECIMAL(20,1)) END AS achievement_pct,
       CAST(disbursed_amount - loan_disbursement_target AS DECIMAL(22,2)) AS variance
FROM j
