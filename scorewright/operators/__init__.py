"""Analytical operators: DataFrame functions and Estimator / Model pairs."""
