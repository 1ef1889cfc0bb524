from leadflume.cli import main

main()
