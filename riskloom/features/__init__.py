"""Model inputs: the numeric feature list, and features built from cards, devices and text."""
