"""What the tests share: a session, made-up input, comparisons and brute-force answers."""
