"""Training sets, feature analysis and models for predicting a cell from its neighbours."""
