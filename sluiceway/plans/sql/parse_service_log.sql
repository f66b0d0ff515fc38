SELECT * FROM logged_decisions
