"""Column expressions shared by the operators; each formula is written once here."""
