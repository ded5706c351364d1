"""Generic DataFrame operators and the validation rules built from them."""
