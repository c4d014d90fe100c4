"""Time intelligence on the warehouse facts: revenue, customers and account balances."""
