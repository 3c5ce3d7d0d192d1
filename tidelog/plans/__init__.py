"""The jobs as DataFrame plans: word count, favourite colour, balances, joins, folds; reference SQL beside each."""
