"""Jobs that clean the text export and impute missing values."""
