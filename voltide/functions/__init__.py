"""Column expressions shared by the operators: cleaning, lenient parsing, float32 bytes, row numbering."""
