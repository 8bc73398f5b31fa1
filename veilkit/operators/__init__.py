"""DataFrame jobs over fields: sampling, detection, scrubbing, mappings and reports."""
