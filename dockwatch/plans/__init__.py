"""The analyses: plain DataFrame-to-DataFrame functions over station data."""
