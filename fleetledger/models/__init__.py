"""Models trained on history: win probability, pricing, demand, segmentation and record linkage."""
