"""Artist genre enrichment using crowdsourced tags from the tag service."""
