"""Film ratings: raw CSV files, clean (silver) tables, reports, corrections and recommendations."""
