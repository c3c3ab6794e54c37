-- uses: fct_status
SELECT *, (purchase_amounts < 0) IS TRUE AS negative_amounts, (balance < 0) IS TRUE AS negative_balance
FROM fct_status
WHERE least(purchase_amounts, balance) < 0
