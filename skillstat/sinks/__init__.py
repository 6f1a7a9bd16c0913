"""Writers: single CSV files, one file per key (CSV or workbook), versioned tables."""
