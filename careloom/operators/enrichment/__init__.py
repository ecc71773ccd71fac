"""Label free text using the support team's keyword lists or a classifier trained on labelled examples."""
