SELECT * FROM transaction_history
