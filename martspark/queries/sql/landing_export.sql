-- uses: received_transactions
SELECT * FROM received_transactions
