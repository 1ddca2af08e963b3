"""Property sales pipeline: computes prices per square metre from wide CSV files of deeds."""
