"""Composable DataFrame operators, independent of file paths and the system clock."""
