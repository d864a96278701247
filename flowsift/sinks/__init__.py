"""Writers for the archive, staging, quarantine tables and exports."""
