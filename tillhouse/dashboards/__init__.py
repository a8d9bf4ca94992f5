"""Datasets for the visuals and slicers of a three-page report."""
