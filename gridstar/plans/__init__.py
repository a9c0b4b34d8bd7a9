"""Jobs of (spark, landing folder) and the reference SQL that states their results."""
