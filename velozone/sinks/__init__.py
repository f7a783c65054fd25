"""Table writers: whole-table replacement, partition replacement, versioned merges, read-back."""
