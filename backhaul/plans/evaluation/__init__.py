"""Jobs that evaluate stored model scores and select thresholds."""
