"""Taxi trips: monthly files, cleaning rules, zone and time reports, and the tip model."""
