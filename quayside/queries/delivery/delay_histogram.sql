-- uses: delay_values AS observations, equal_width_bins
SELECT * FROM equal_width_bins
