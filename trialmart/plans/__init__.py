"""The clinical-trial models, reports and jobs composed from the operators."""
