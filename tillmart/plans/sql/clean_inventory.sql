-- Every pastry count, with a copy of its trading date.
SELECT *, transactiondate AS date FROM pastry_inventory
