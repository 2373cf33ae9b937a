"""Reports on the feeds, the links and the models, for analysts and data stewards."""
