"""Road accident dataset: four related tables of accidents, locations, vehicles and persons."""
