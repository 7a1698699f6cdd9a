"""Lead log processing: typed profiles, marketing attribution, identity resolution and database extraction."""
