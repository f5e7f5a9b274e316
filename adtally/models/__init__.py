"""Click rate and traffic models. Parameters that scale with the data are kept in DataFrames."""
