"""Writers for the stored tables and published reports."""
