"""Models trained on an index: clustering, classification, LSI, topic modelling and ranking."""
