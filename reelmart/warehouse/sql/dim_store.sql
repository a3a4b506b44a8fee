SELECT * FROM described_stores
