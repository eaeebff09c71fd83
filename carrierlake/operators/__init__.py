"""Table operators: keyed change merges and business-event mutations."""
