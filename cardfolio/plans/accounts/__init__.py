"""Account analytics: profiles, statements, spend trends, spending bursts, credit limits and dormancy."""
