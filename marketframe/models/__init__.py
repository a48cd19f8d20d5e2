"""Regression models over look-back samples: training, tuning, selection and scoring."""
