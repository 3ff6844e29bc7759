"""Writers for the archive, the published reports and CSV exports."""
