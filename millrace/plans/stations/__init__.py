"""Bike stations: parse fetched JSON documents into readings and current availability."""
